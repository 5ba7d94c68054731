from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from loanstrata.llm.embedding_dedup import (
    SketchSpace,
    embedding_classes,
    compute_sketches,
)
from loanstrata.llm.regions import TaskLimits
from tests.llm import brute_force
from tests.llm.corpora import with_clashing_columns
from tests.support.compare import assert_rows_equal

SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
)


def table(spark, rows):
    records = [dict(zip(SCHEMA.names, row)) for row in rows]
    return with_clashing_columns(
        spark.createDataFrame(pa.Table.from_pylist(records, SCHEMA))
    )


def vector_at_cosine(
    vector: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Return a random unit vector with the given cosine similarity to `vector`."""
    unit = vector / np.linalg.norm(vector)
    orthogonal = rng.standard_normal(len(vector))
    orthogonal -= orthogonal @ unit * unit
    return cosine * unit + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


def test_deep_partition_trees_match_brute_force(large_scale_spark):
    rng = np.random.default_rng(0)
    # Offset the mean: real embeddings lie in a cone, which hyperplanes through the origin would fail to partition.
    base_vectors = list(rng.standard_normal((500, 32)) + 1)
    vectors = base_vectors + [
        3 * vector_at_cosine(vector, 0.9801, rng) for vector in base_vectors[:150]
    ]
    vectors += [
        vector_at_cosine(vector, 0.9799, rng) for vector in base_vectors[150:250]
    ]
    vectors += [vector_at_cosine(base_vectors[300], 0.999, rng) for _ in range(400)]
    vectors += [vector_at_cosine(base_vectors[301], 0.989, rng) for _ in range(150)] + [
        base_vectors[302]
    ] * 300
    rows = [((i * 7) % 2003, vector.tolist(), 1) for i, vector in enumerate(vectors)]
    valid = base_vectors[0].tolist()
    invalid_vectors = [
        None,
        [],
        [0.0] * 32,
        [None, *valid[1:]],
        [math.nan, *valid[1:]],
        [math.inf, *valid[1:]],
    ]
    rows += [(3000 + i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [(4000, valid, 2), (4001, valid, None), (4002, valid, None)]
    rows += [(None, valid, 1), (4003, valid[:5], 1), (4003, valid[:5], 1)]

    actual_df = embedding_classes(
        table(large_scale_spark, rows),
        limits=TaskLimits(region=64, sample=128, piece=500),
    )
    assert_rows_equal(actual_df, brute_force.cosine_clusters(rows))


@pytest.mark.parametrize("dimension", [2, 64, 768])
@pytest.mark.parametrize("cosine", [0.9, 0.98, 0.9999])
def test_sketches_link_vectors_at_the_similarity_threshold(dimension, cosine):
    rng = np.random.default_rng(dimension)
    vectors = list(rng.standard_normal((1000, dimension)))
    similar_vectors = [vector_at_cosine(vector, cosine, rng) for vector in vectors]
    left, right = (
        pa.chunked_array([compute_sketches(pa.array(side), seed=0)])
        for side in (vectors, similar_vectors)
    )
    adjacency = SketchSpace(cosine, spill=0.5).links(left, right)
    assert adjacency.diagonal().all()
    assert dimension == 2 or adjacency.mean() < 0.002


def test_keeps_all_dissimilar_or_invalid_vectors(spark):
    for vectors in ([[1.0, 0.0], [0.0, 1.0]], [None, [0.0]]):
        actual_df = embedding_classes(
            table(spark, [(vec_id, vector, 1) for vec_id, vector in enumerate(vectors)])
        )
        assert_rows_equal(actual_df, [(0, 0, 0, True), (1, 0, 1, True)])


def test_empty_input_returns_no_rows(spark):
    assert embedding_classes(table(spark, [])).collect() == []
