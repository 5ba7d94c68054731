"""Compare items within each region, count links (matching pairs) and compute connected components.

The full edge list is never materialized. A task returns a count and one spanning edge per item it processes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from loanstrata.llm.arrays import iter_group_indices, intersection_sizes
from loanstrata.llm.batches import map_groups
from loanstrata.llm.components import component_roots, local_roots
from loanstrata.llm.regions import TaskLimits, MetricSpace, hash_bucket, split_regions
from loanstrata.llm.row_keys import task_salt
from loanstrata.llm.scratch import ScratchDir
from loanstrata.operators.skew import HotKeys, lookup_join

LINKS_SCHEMA = "item BIGINT, links BIGINT, root BIGINT"


def find_links(
    members: DataFrame,
    items: DataFrame,
    space: MetricSpace,
    limits: TaskLimits,
    scratch: ScratchDir,
) -> DataFrame:
    """Self-join ``items`` (item, copies, value) within the regions of ``members`` (region, item, load).

    Summing ``links`` over an item's rows gives the number of other items it matches, including their duplicates.
    The (item, root) pairs are edges with the same connected components as the full link graph.
    """
    members = split_regions(members, items, space, limits, scratch)
    item_regions = members.groupBy("item", "load").agg(
        collect_list("region").alias("regions"),
        collect_list(when(col("resident"), col("region"))).alias("homes"),
        F.min(when(col("core"), col("region"))).alias("clique"),
    )
    item_regions = scratch.store(item_regions)

    def compare_tiles(table: pa.Table) -> Iterator[pa.Table]:
        for _, indices in iter_group_indices(table["tile"].to_numpy()):
            yield from _compare_tile(table.slice(indices[0], len(indices)), space)

    # Force a sort-merge join: Spark estimates exploded rows at their pre-explode size and might broadcast them.
    tiles = (
        _assign_tiles(item_regions, limits, scratch)
        .hint("merge")
        .join(items.select("item", "copies", "value"), "item")
    )
    tile_links = map_groups(
        tiles.select("*", inline("tiles")).drop("tiles"),
        "tile",
        compare_tiles,
        LINKS_SCHEMA,
    )
    return scratch.store(tile_links.unionByName(_clique_links(item_regions, items)))


def _clique_links(item_regions: DataFrame, items: DataFrame) -> DataFrame:
    """Return the links within cliques. They follow from the triangle inequality, so no comparisons are needed."""
    clique_members = item_regions.filter(col("clique").isNotNull()).select(
        "item", "clique"
    )
    with_copies = clique_members.join(items.select("item", "copies"), "item")
    cliques = with_copies.groupBy("clique").agg(
        F.sum("copies").alias("size"), F.min("item").alias("root")
    )
    with_clique_size = lookup_join(
        with_copies, cliques, HotKeys(clique_members, "clique"), "item"
    )
    return with_clique_size.select(
        "item", (col("size") - col("copies")).alias("links"), "root"
    )


def _assign_tiles(
    item_regions: DataFrame, limits: TaskLimits, scratch: ScratchDir
) -> DataFrame:
    """Assign comparison tiles to each (item, region) pair. A small region is a single tile.

    A dense region is hashed into buckets, and each tile compares the primary members of one bucket with all members
    of another. The region's largest clique gets dedicated buckets, which need not be compared with each other.
    """
    members = item_regions.withColumn("region", explode("regions"))
    loads = members.groupBy("region", "clique").agg(F.sum("load").alias("load"))
    main_clique = F.max(when(col("clique").isNotNull(), struct("load", "clique")))
    main_clique_load = coalesce(main_clique["load"], lit(0))
    layouts = loads.groupBy("region").agg(
        F.sum("load").alias("total"),
        main_clique["clique"].alias("main_clique"),
        ceil(main_clique_load / limits.region).alias("tight"),
        ceil((F.sum("load") - main_clique_load) / limits.region).alias("loose"),
    )
    layouts = scratch.store(layouts.filter(col("total") > limits.region))
    members = lookup_join(
        members, layouts, HotKeys(members, "region"), "item", "left"
    ).fillna({"loose": 1, "tight": 0})

    n_other_buckets = col("loose")
    n_clique_buckets = col("tight")
    bucket = col("strip")
    in_main_clique = col("clique") == col("main_clique")
    members = members.filter(n_other_buckets > 0).withColumns(
        {
            "strip": when(
                in_main_clique, n_other_buckets + hash_bucket(n_clique_buckets, "item")
            ).otherwise(hash_bucket(n_other_buckets, "item")),
            "partners": sequence(
                lit(0),
                when(in_main_clique, n_other_buckets).otherwise(
                    n_other_buckets + n_clique_buckets
                )
                - 1,
            ),
        }
    )
    bucket_pairs = array_union(
        transform("partners", lambda other: array(bucket, other)),
        transform("partners", lambda other: array(other, bucket)),
    )
    tiles = transform(
        bucket_pairs,
        lambda pair: struct(
            xxhash64("region", pair).alias("tile"),
            ((pair[0] == bucket) & array_contains("homes", col("region"))).alias(
                "left"
            ),
            (pair[1] == bucket).alias("right"),
        ),
    )
    earlier_regions = [
        F.filter(name, lambda other: other < col("region")).alias(name)
        for name in ("homes", "regions")
    ]
    tiled = members.withColumn("tiles", tiles)
    return tiled.select(
        "item", coalesce("clique", "item").alias("kin"), *earlier_regions, "tiles"
    )


def _compare_tile(tile: pa.Table, space: MetricSpace) -> Iterator[pa.Table]:
    left_rows = np.flatnonzero(tile["left"].to_numpy())
    right_rows = np.flatnonzero(tile["right"].to_numpy())
    left = tile.take(left_rows)
    right = tile.take(right_rows)
    # Count a pair only in the first region it shares. Pairs within a clique are counted separately.
    already_compared = intersection_sizes(left["homes"], right["regions"]) > 0
    should_compare = ~already_compared & (
        left["kin"].to_numpy()[:, None] != right["kin"].to_numpy()
    )
    if not should_compare.any():
        return
    matches = should_compare & space.links(left["value"], right["value"])
    items = tile["item"].to_numpy()
    link_counts = np.zeros(len(tile), np.int64)
    link_counts[left_rows] = matches @ right["copies"].to_numpy()
    left_matches, right_matches = np.nonzero(matches)
    components = local_roots(
        len(tile), left_rows[left_matches], right_rows[right_matches]
    )
    min_items = items.copy()
    np.minimum.at(min_items, components, items)
    result = pa.table(
        {"item": items, "links": link_counts, "root": min_items[components]}
    )
    yield result.filter(np.bincount(components)[components] > 1)


def assign_components(
    rows: DataFrame, links: DataFrame, id_column: str, scratch: ScratchDir
) -> DataFrame:
    """Replace ``item`` in the materialized ``rows`` with ``n_links`` and ``component_id`` (the component's minimum id).

    Rows with the same item are duplicates and match each other. A row with a null item never matches.
    """
    roots = component_roots(links.filter(col("item") != col("root")), scratch)
    items = rows.filter(col("item").isNotNull()).groupBy("item")
    items = items.agg(count("*").alias("copies"), F.min(id_column).alias("least"))
    items = items.join(
        links.groupBy("item").agg(F.sum("links").alias("links")), "item", "left"
    )
    n_links = col("copies") - 1 + coalesce("links", lit(0))
    linked = items.filter(n_links > 0).join(roots, "item", "left")
    linked = scratch.store(
        linked.select(
            "item",
            "least",
            n_links.alias("n_links"),
            coalesce("root", "item").alias("root"),
        )
    )
    component_ids = scratch.store(
        linked.groupBy("root").agg(F.min("least").alias("component_id"))
    )
    item_components = lookup_join(
        linked, component_ids, HotKeys(linked, "root"), "item"
    ).select("item", "n_links", "component_id")
    singleton_defaults = {
        "n_links": coalesce("n_links", lit(0)),
        "component_id": coalesce("component_id", id_column),
    }
    result = lookup_join(
        rows, item_components, HotKeys(rows, "item"), task_salt(id_column), "left"
    )
    return result.withColumns(singleton_defaults).drop("item")
