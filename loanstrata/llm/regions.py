"""Shared partitioning for similarity joins: split a metric space into overlapping regions of bounded size.

An *item* is one distinct value, such as a shingle set or a vector, with its number of ``copies``
and its ``load``, its memory footprint relative to a typical item. A *membership* assigns an item to a
region, either as a ``resident`` or as a replica. A region is responsible for all pairs between one of
its residents and any of its members.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from loanstrata.llm.arrays import iter_group_indices
from loanstrata.llm.batches import map_groups
from loanstrata.llm.scratch import ScratchDir
from loanstrata.operators.frames import union_all
from loanstrata.operators.skew import HotKeys, lookup_join

MEMBERSHIP_SCHEMA = "region BIGINT, item BIGINT, load INT, resident BOOLEAN, core BOOLEAN, closed BOOLEAN"

_N_CANDIDATE_CENTRES = 32
# Guards the triangle inequality bounds against floating-point rounding errors.
DISTANCE_TOLERANCE = 1e-6


@dataclass(frozen=True)
class TaskLimits:
    """Size limits for a single task, in units of load.

    Regions larger than ``region`` are split by a rule fitted on a sample of size ``sample`` and applied in
    chunks of size ``piece``. A region that cannot be split is compared in square tiles of side ``region``.
    """

    region: int = 1024
    sample: int = 512
    piece: int = 4096


class Cell(NamedTuple):
    """The row indices assigned to one child region, and a mask of which are its residents."""

    rows: np.ndarray
    resident: np.ndarray


class MetricSpace(Protocol):
    """A distance metric on values. Two values match only if they are within ``radius`` of each other."""

    radius: float

    def distances(self, left: pa.ChunkedArray, right: pa.ChunkedArray) -> np.ndarray:
        """Return the pairwise distance matrix between the left and right values."""

    def links(self, left: pa.ChunkedArray, right: pa.ChunkedArray) -> np.ndarray:
        """Return a boolean matrix of pairwise matches between the left and right values."""

    def split(
        self,
        values: pa.ChunkedArray,
        sample: pa.ChunkedArray,
        target_cells: float,
        seed: int,
    ) -> list[Cell]:
        """Assign values to about ``target_cells`` cells, or return no cells if splitting saves too little work.

        Cell boundaries depend only on the sample and the seed, so they are the same for all chunks of a region.
        """


def split_regions(
    members: DataFrame,
    items: DataFrame,
    space: MetricSpace,
    limits: TaskLimits,
    scratch: ScratchDir,
) -> DataFrame:
    """Split the regions of ``members`` (region, item, load) until each is small enough or too dense to benefit.

    Returns the final memberships, each with the ``total`` load of its region. Regions with no pair to compare are dropped.
    """
    members = members.withColumns(
        {"resident": lit(True), "core": lit(False), "closed": lit(False)}
    )
    needs_split = (col("total") > limits.region) & ~col("closed")
    finished_dfs = []
    while True:
        members = scratch.store(members)
        has_pair = F.max("resident") & (count("*") > 1)
        totals = members.groupBy("region").agg(
            F.sum("load").alias("total"), has_pair.alias("has_pair")
        )
        totals = scratch.store(totals.filter("has_pair").drop("has_pair"))
        members = scratch.store(
            lookup_join(members, totals, HotKeys(members, "region"), "item")
        )
        finished_dfs.append(members.filter(~needs_split))
        oversized_df = members.filter(needs_split)
        if oversized_df.isEmpty():
            return union_all(finished_dfs)
        members = _split_once(
            oversized_df.join(items.select("item", "value"), "item"), space, limits
        )


def hash_bucket(n_buckets: Column, *keys: Column | str) -> Column:
    """Hash ``keys`` to a deterministic bucket from 0 to ``n_buckets - 1``."""
    return pmod(xxhash64(*keys), n_buckets)


def _split_once(
    members: DataFrame, space: MetricSpace, limits: TaskLimits
) -> DataFrame:
    """Split each region into chunks, replicate its sample to every chunk, and route its members to child regions."""
    n_chunks = ceil(col("total") / limits.piece)
    assigned_chunk = hash_bucket(n_chunks, "item")
    is_sampled = hash_bucket(col("total"), "region", "item") < limits.sample
    chunk_ids = when(is_sampled, sequence(lit(0), n_chunks - 1)).otherwise(
        array(assigned_chunk)
    )
    chunks = members.withColumn("number", explode(chunk_ids)).withColumns(
        {
            "piece": xxhash64("region", "number"),
            "sampled": is_sampled,
            "routed": col("number") == assigned_chunk,
        }
    )

    def route_chunks(table: pa.Table) -> Iterator[pa.Table]:
        for _, indices in iter_group_indices(table["piece"].to_numpy()):
            chunk = table.slice(indices[0], len(indices))
            rows = chunk.filter(chunk["routed"])
            sample = chunk.filter(chunk["sampled"]).sort_by("item")
            if len(rows):
                yield from _route_chunk(rows, sample["value"], space, limits)

    return map_groups(chunks, "piece", route_chunks, MEMBERSHIP_SCHEMA)


def _route_chunk(
    rows: pa.Table, sample: pa.ChunkedArray, space: MetricSpace, limits: TaskLimits
) -> Iterator[pa.Table]:
    region = rows["region"][0].as_py()
    total_load = rows["total"][0].as_py()
    all_false = np.zeros(len(rows), bool)

    def build_child_region(
        child_index: int, cell: Cell, closed: bool = False, core: np.ndarray = all_false
    ) -> pa.Table:
        child_id = xxhash.xxh3_64_intdigest(f"{region}/{child_index}".encode()) - 2**63
        return pa.table(
            {
                "region": np.full(len(cell.rows), child_id, np.int64),
                "item": rows["item"].take(cell.rows),
                "load": rows["load"].take(cell.rows),
                "resident": rows["resident"].to_numpy()[cell.rows] & cell.resident,
                "core": core[cell.rows],
                "closed": np.full(len(cell.rows), closed),
            }
        )

    centre = _find_clique_centre(sample, space)
    if centre is not None:
        # Items within 0.5 * radius of the centre all match each other, and cannot match items beyond 1.5 * radius.
        distances = space.distances(rows["value"], centre)[:, 0]
        is_core = distances <= space.radius / 2 - DISTANCE_TOLERANCE
        is_near = distances <= 1.5 * space.radius
        is_inner = distances <= 2.5 * space.radius + DISTANCE_TOLERANCE
        yield build_child_region(
            0,
            Cell(np.flatnonzero(is_inner), is_near[is_inner]),
            closed=True,
            core=is_core,
        )
        yield build_child_region(1, Cell(np.flatnonzero(~is_core), ~is_near[~is_core]))
    elif len(sample) > 1 and (
        cells := space.split(
            rows["value"], sample, total_load / limits.region, region % 2**64
        )
    ):
        for child_index, cell in enumerate(cells):
            yield build_child_region(child_index, cell)
    else:
        yield build_child_region(0, Cell(np.arange(len(rows)), ~all_false), closed=True)


def _find_clique_centre(
    sample: pa.ChunkedArray, space: MetricSpace
) -> pa.ChunkedArray | None:
    """Return a value with over half the sample within half a radius (an unsplittable clique), or None."""
    if len(sample) < 2:
        return None
    coverage = (
        space.distances(sample[:_N_CANDIDATE_CENTRES], sample)
        <= space.radius / 2 - DISTANCE_TOLERANCE
    ).mean(axis=1)
    return sample.slice(coverage.argmax(), 1) if coverage.max() > 0.5 else None
