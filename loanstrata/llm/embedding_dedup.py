"""Near-duplicate detection for embeddings, using a forest of random-projection spill trees.

Each tree shuffles its members once per level, so the trees are built on *sketches*: a few random projections of a
vector, quantized to one byte each. Full vectors are shuffled only for verification, when their sketch has a
neighbour in a leaf.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    lit,
    size,
    when,
    xxhash64,
)

from loanstrata.llm.arrays import iter_group_indices
from loanstrata.llm.batches import limit_arrow_batch_size, map_groups
from loanstrata.llm.linking import assign_components, find_links
from loanstrata.llm.regions import Cell, TaskLimits, split_regions
from loanstrata.llm.scratch import ScratchDir, materialize
from loanstrata.llm.words import to_bytes_and_offsets, to_binary_array
from loanstrata.operators.skew import filter_by_keys

SKETCH_BYTES = 32
# Random projections of a unit vector are standard normal. They are quantized to int8 with this many steps per unit.
_QUANTIZATION_STEPS = 32
# Sketching inflates the squared distance by more than this factor for one pair in 200,000.
_MAX_DISTORTION = 2.5

_N_CANDIDATE_DIRECTIONS = 8
# A node is split only if its two children retain at most this fraction of its pairs.
_MAX_REMAINING_PAIR_RATIO = 0.9
# A node with fewer sampled vectors is deferred to the next level, where it is resampled.
_MIN_NODE_SAMPLES = 16


class CosineSpace:
    """Metric space of vectors under angular distance."""

    def __init__(self, min_cosine: float, spill: float):
        self.min_cosine = min_cosine
        self.radius = math.acos(min_cosine)
        self._spill_chord = spill * math.sqrt(2 - 2 * min_cosine)

    def distances(self, left: pa.ChunkedArray, right: pa.ChunkedArray) -> np.ndarray:
        return np.arccos(np.clip(_unit_rows(left) @ _unit_rows(right).T, -1, 1))

    def links(self, left: pa.ChunkedArray, right: pa.ChunkedArray) -> np.ndarray:
        left = _scaled_rows(left)
        right = _scaled_rows(right)
        norm_products = np.outer(
            np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1)
        )
        return left @ right.T / norm_products >= self.min_cosine

    def split(
        self,
        values: pa.ChunkedArray,
        sample: pa.ChunkedArray,
        n_parts: float,
        seed: int,
    ) -> list[Cell]:
        vectors = _unit_rows(values)
        # Projected onto a random direction, two vectors differ by about distance / sqrt(dimension).
        return _build_spill_tree(
            vectors,
            _unit_rows(sample),
            self._spill_chord / math.sqrt(vectors.shape[1]),
            n_parts,
            seed,
        )


class SketchSpace:
    """Metric space of sketches under Euclidean distance.

    Two sketches match if their vectors could, allowing for projection distortion and quantization error.
    """

    def __init__(self, min_cosine: float, spill: float):
        scaled_distance = _QUANTIZATION_STEPS * math.sqrt(2 - 2 * min_cosine)
        self.radius = math.sqrt(SKETCH_BYTES) * (
            math.sqrt(_MAX_DISTORTION) * scaled_distance + 1
        )
        self._band = spill * scaled_distance + 0.5

    def distances(self, left: pa.ChunkedArray, right: pa.ChunkedArray) -> np.ndarray:
        left = _sketch_matrix(left)
        right = _sketch_matrix(right)
        return np.sqrt(
            (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1) - 2 * left @ right.T
        )

    def links(self, left: pa.ChunkedArray, right: pa.ChunkedArray) -> np.ndarray:
        return self.distances(left, right) <= self.radius

    def split(
        self,
        values: pa.ChunkedArray,
        sample: pa.ChunkedArray,
        n_parts: float,
        seed: int,
    ) -> list[Cell]:
        return _build_spill_tree(
            _sketch_matrix(values), _sketch_matrix(sample), self._band, n_parts, seed
        )


def compute_sketches(vectors: pa.Array, seed: int) -> pa.Array:
    """Return the sketch of each vector. The projection directions depend only on the seed and the vector's dimension."""
    projections = np.zeros((len(vectors), SKETCH_BYTES))
    for dimension, indices in iter_group_indices(vectors.value_lengths().to_numpy()):
        directions = np.random.default_rng([seed % 2**64, dimension]).standard_normal(
            (dimension, SKETCH_BYTES)
        )
        projections[indices] = _unit_rows(vectors.take(indices)) @ directions
    quantized = (
        np.rint(projections * _QUANTIZATION_STEPS).clip(-127, 127).astype(np.int8)
    )
    return to_binary_array(
        quantized.view(np.uint8).ravel(), SKETCH_BYTES * np.arange(len(vectors) + 1)
    )


def _sketch(column: str, seed: int) -> Column:
    @arrow_udf("BINARY")
    def sketch(vectors: pa.Array) -> pa.Array:
        return compute_sketches(vectors, seed)

    return sketch(column)


def _sketch_matrix(sketches: pa.ChunkedArray) -> np.ndarray:
    """Decode sketches into an integer-valued matrix, one row each. Their dot products are exact in float32."""
    return (
        to_bytes_and_offsets(sketches.combine_chunks())[0]
        .view(np.int8)
        .reshape(-1, SKETCH_BYTES)
        .astype(np.float32)
    )


def _build_spill_tree(
    points: np.ndarray, sample: np.ndarray, margin: float, n_parts: float, seed: int
) -> list[Cell]:
    """Build a few tree levels from the sample and assign the points to the leaves.

    Points within ``margin`` of a split go to both children.
    """
    rng = np.random.default_rng(seed)
    max_leaf_samples = min(
        max(len(sample) / n_parts, _MIN_NODE_SAMPLES), len(sample) - 1
    )

    def iter_leaves(
        indices: np.ndarray, node_sample: np.ndarray
    ) -> Iterator[np.ndarray]:
        split = (
            _choose_split(node_sample, margin, rng)
            if len(node_sample) > max_leaf_samples
            else None
        )
        if split is None:
            yield indices
            return
        direction, threshold = split
        offsets = points[indices] @ direction - threshold
        sample_offsets = node_sample @ direction - threshold
        yield from iter_leaves(
            indices[offsets <= margin], node_sample[sample_offsets <= margin]
        )
        yield from iter_leaves(
            indices[offsets >= -margin], node_sample[sample_offsets >= -margin]
        )

    cells = [
        Cell(indices, np.ones(len(indices), bool))
        for indices in iter_leaves(np.arange(len(points)), sample)
    ]
    return cells if len(cells) > 1 else []


def _choose_split(
    node_sample: np.ndarray, margin: float, rng: np.random.Generator
) -> tuple[np.ndarray, float] | None:
    """Return the (direction, threshold) that leaves the fewest pairs, or None if no split prunes enough.

    Tries every threshold along a few random directions. Spilled points count towards both children.
    """
    best_split = None
    min_pairs = _MAX_REMAINING_PAIR_RATIO * len(node_sample) ** 2
    for direction in rng.standard_normal(
        (_N_CANDIDATE_DIRECTIONS, node_sample.shape[1])
    ):
        direction /= np.linalg.norm(direction)
        projections = np.sort(node_sample @ direction)
        thresholds = (projections[1:] + projections[:-1]) / 2
        n_below = np.searchsorted(projections, thresholds + margin, side="right")
        n_above = len(node_sample) - np.searchsorted(projections, thresholds - margin)
        pair_counts = n_below**2 + n_above**2
        if pair_counts.min() < min_pairs:
            best_split = (direction, thresholds[pair_counts.argmin()])
            min_pairs = pair_counts.min()
    return best_split


def _scaled_rows(values: pa.ChunkedArray) -> np.ndarray:
    """Return the vectors as float64 rows, each scaled by a power of two to avoid overflow or underflow when squared."""
    rows = (
        pc.list_flatten(values).to_numpy().astype(np.float64).reshape(len(values), -1)
    )
    return np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1, keepdims=True))[1])


def _unit_rows(values: pa.ChunkedArray) -> np.ndarray:
    rows = _scaled_rows(values)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _candidates(
    leaves: DataFrame, sketches: DataFrame, space: SketchSpace, limits: TaskLimits
) -> DataFrame:
    """Return (region, item) for members with a neighbour in their leaf and all members of leaves too dense to split."""

    def filter_with_neighbours(table: pa.Table) -> Iterator[pa.Table]:
        for _, indices in iter_group_indices(table["region"].to_numpy()):
            leaf = table.slice(indices[0], len(indices))
            yield leaf.select(["region", "item"]).filter(
                space.links(leaf["value"], leaf["value"]).sum(axis=1) > 1
            )

    is_dense = col("total") > limits.region
    small, dense = (
        leaves.filter(condition).select("region", "item")
        for condition in (~is_dense, is_dense)
    )
    small = small.join(sketches.select("item", "value"), "item")
    return map_groups(
        small, "region", filter_with_neighbours, "region BIGINT, item BIGINT"
    ).unionByName(dense)


def embedding_classes(
    embeddings: DataFrame,
    min_cosine: float = 0.98,
    n_trees: int = 8,
    spill: float = 0.5,
    seed: int = 0,
    limits: TaskLimits = TaskLimits(),
) -> DataFrame:
    """Cluster ``embeddings`` (vec_id, embedding, label) into groups of near-duplicates within each label.

    Builds ``n_trees`` trees per label by recursive random splits. A vector goes to both children if it is within
    ``spill`` standard deviations of the split, measured on the projected gap between two vectors exactly at
    ``min_cosine``. Sketches in the same leaf are compared, and candidates are verified on the full vectors in
    double precision, so no match is below ``min_cosine``. About 1% of splits separate a pair exactly at that
    threshold; with the defaults and 20 levels, an estimated one such pair in 10,000 or fewer is missed.

    Returns vec_id, n_links, component_id (the minimum vec_id in the connected component) and kept (whether vec_id
    equals component_id).

    The output has one row per input row. Identical vectors, detected by a 64-bit hash, match each other, so
    duplicate rows do too. A row never matches if its label is null, or if its vector is null, empty, zero or has a
    null or non-finite element. Vectors of different lengths never match. The component_id is null only if every
    vec_id in the component is null. Extra columns are ignored, and empty input returns an empty result.
    """
    if not 0 < min_cosine < 1 or n_trees < 1:
        raise ValueError(
            "min_cosine must lie between 0 and 1, and there must be a tree"
        )
    limit_arrow_batch_size(embeddings)
    is_finite = forall("embedding", lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    is_valid = (
        col("label").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    )
    group_key = xxhash64("label", size("embedding"))
    load = lit(1).alias("load")
    vectors = embeddings.select(
        "vec_id",
        group_key.alias("group"),
        when(is_valid, xxhash64(group_key, "embedding")).alias("item"),
        col("embedding").alias("value"),
    )
    with ScratchDir(embeddings.sparkSession, "embedding-dedup") as scratch:
        rows = scratch.store(vectors.select("vec_id", "item"))
        items = vectors.filter(col("item").isNotNull()).groupBy(
            "item", "group", "value"
        )
        items = scratch.store(items.agg(count("*").alias("copies")))
        roots = explode(
            array(*[xxhash64(lit(seed), lit(tree), "group") for tree in range(n_trees)])
        )
        sketches = scratch.store(
            items.select("item", "group", _sketch("value", seed).alias("value"))
        )
        members = sketches.select(roots.alias("region"), "item", load)
        sketch_space = SketchSpace(min_cosine, spill)
        leaves = split_regions(members, sketches, sketch_space, limits, scratch)
        candidates = scratch.store(
            _candidates(leaves, sketches, sketch_space, limits).select("*", load)
        )
        items = scratch.store(filter_by_keys(items, candidates.select("item")))
        links = find_links(
            candidates, items, CosineSpace(min_cosine, spill), limits, scratch
        )
        result = assign_components(rows, links, "vec_id", scratch)
        return materialize(
            result.withColumn("kept", col("vec_id").eqNullSafe(col("component_id"))),
            "embedding-classes",
        )
