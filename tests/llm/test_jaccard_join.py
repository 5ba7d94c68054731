from __future__ import annotations

from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import functions as F

from loanstrata.llm.components import component_roots
from loanstrata.llm.jaccard_join import JaccardSpace, jaccard_classes
from loanstrata.llm.linking import find_links
from loanstrata.llm.regions import TaskLimits, split_regions
from loanstrata.llm.scratch import ScratchDir
from loanstrata.llm.shingles import _emit_postings
from tests.llm import brute_force
from tests.llm.corpora import documents, replace_words, edge_case_rows, prose, text
from tests.support.compare import assert_rows_equal
from tests.support.folders import create_df

SPACE = JaccardSpace(Fraction(3, 4))
TINY_LIMITS = TaskLimits(region=24, sample=48, piece=40)


def clustered_sets(n_clusters: int, per_cluster: int) -> list[dict[str, object]]:
    """Generate shingle sets in disjoint clusters, within which only some pairs meet the Jaccard threshold."""
    rng = np.random.default_rng(0)
    shingle_sets = [
        100 * (item % n_clusters) + rng.permutation(24)[:20]
        for item in range(n_clusters * per_cluster)
    ]
    return [
        {"item": item, "n_shingles": 20, "shared": shingles.tolist()}
        for item, shingles in enumerate(shingle_sets)
    ]


def adjacency_matrix(values: list[dict[str, object]]) -> np.ndarray:
    sets = [set(value["shared"]) for value in values]
    return np.array([[4 * len(a & b) >= 3 * len(a | b) for b in sets] for a in sets])


def test_classes_and_link_counts_match_brute_force_on_edge_cases(large_scale_spark):
    base = prose("base", 120)
    chain = prose("chain", 400)
    prefix = prose("common", 30)
    boundary = prose("tie", 8)
    bodies = [text(base)] * 70
    bodies += [text(base, prose(("tight", i), 2)) for i in range(90)]
    bodies += [text(replace_words(base, i, 1 + i % 6)) for i in range(60)]
    bodies += [text(replace_words(chain[::-1][:90], i, 2)) for i in range(70)]
    bodies += [text(chain[start : start + 100]) for start in range(0, 300, 10)]
    bodies += [text(prefix, prose(("own", i), 3 + i)) for i in range(40)]
    bodies += [
        text(boundary),
        text(boundary[:7]),
        text(boundary[:6]),
        "Two Words",
        "two\twords",
        "words two",
        "É",
        "é",
    ]
    rows = [
        ((i * 37) % 1000 - 500, body) for i, body in enumerate(bodies)
    ] + edge_case_rows()
    actual_df = jaccard_classes(documents(large_scale_spark, rows), limits=TINY_LIMITS)
    assert_rows_equal(actual_df, brute_force.jaccard_classes(rows))


def test_custom_threshold_and_shingle_size(spark):
    rows = [(i, text(replace_words(prose(i % 3, 30), i, i % 9))) for i in range(60)]
    assert_rows_equal(
        jaccard_classes(documents(spark, rows), 0.6, 2),
        brute_force.jaccard_classes(rows, 60, 2),
    )


def test_recursion_within_a_task_finds_all_links():
    values = clustered_sets(n_clusters=45, per_cluster=6)
    column = pa.chunked_array([values])
    assert (SPACE.links(column, column) == adjacency_matrix(values)).all()


def test_voronoi_partitioning_splits_large_region_and_counts_each_link_once(spark):
    values = clustered_sets(n_clusters=12, per_cluster=15)
    items_df = spark.createDataFrame(pa.table({"value": values})).selectExpr(
        "value.item", "1L AS copies", "value"
    )
    members_df = items_df.selectExpr("0L AS region", "item", "1 AS load")
    with ScratchDir(spark, "test") as scratch:
        assert (
            split_regions(members_df, items_df, SPACE, TINY_LIMITS, scratch)
            .agg(F.max("total"))
            .first()[0]
            <= 45
        )
        counts_df = (
            find_links(members_df, items_df, SPACE, TINY_LIMITS, scratch)
            .groupBy("item")
            .sum("links")
        )
        assert_rows_equal(
            counts_df,
            [
                (item, int(n) - 1)
                for item, n in enumerate(adjacency_matrix(values).sum(axis=1))
                if n > 1
            ],
        )


def test_connected_components_of_shuffled_path_star_and_random_graph(spark):
    rng = np.random.default_rng(0)
    path = rng.permutation(60).tolist()
    pairs = [*zip(path, path[1:]), *((99, leaf) for leaf in range(60, 99))]
    pairs += rng.integers(100, 200, (70, 2)).tolist()
    edges_df = create_df(
        spark,
        [(max(pair), min(pair)) for pair in pairs if pair[0] != pair[1]],
        "item BIGINT, root BIGINT",
    )
    expected = [
        (item, root)
        for item, (root, _) in enumerate(
            brute_force.connected_components(range(200), pairs)
        )
        if item != root
    ]
    with ScratchDir(spark, "test") as scratch:
        assert_rows_equal(component_roots(edges_df, scratch), expected)


def test_empty_input_returns_no_rows(spark):
    assert jaccard_classes(documents(spark, [])).collect() == []


def test_posting_size_overhead_stays_low_with_many_buckets():
    words = np.random.default_rng(0).integers(10**6, size=(1000, 504))
    texts = pa.record_batch({"text": [" ".join(map(str, row)) for row in words]})
    posting_batches = _emit_postings(
        [texts], size=5, buckets=64, hot=pd.Series([], np.empty(0, np.int64), np.int64)
    )
    assert sum(batch.nbytes for batch in posting_batches) < 7 * 1000 * 500
