"""Exact n-gram Jaccard similarity self-join, implemented as a metric-space join over shingle sets."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    row_number,
    size,
    struct,
    to_json,
    xxhash64,
)

from loanstrata.llm.arrays import intersection_sizes
from loanstrata.llm.batches import limit_arrow_batch_size
from loanstrata.llm.linking import assign_components, find_links
from loanstrata.llm.regions import DISTANCE_TOLERANCE, Cell, TaskLimits
from loanstrata.llm.row_keys import KeyedRows, row_key
from loanstrata.llm.scratch import ScratchDir, materialize
from loanstrata.llm.shingles import overlapping_sets, set_summary
from loanstrata.operators.skew import HotKeys, lookup_join

_MAX_PIVOTS = 32
# A region with at most this many pairs is compared by brute force.
_LEAF_PAIRS = 32 * 32
# A Voronoi split is applied only if its cells retain at most this fraction of the region's pairs.
_MAX_REMAINING_PAIR_RATIO = 0.5
_SHINGLES_PER_LOAD = 1024


class JaccardSpace:
    """Metric space of sets under Jaccard distance, 1 - |intersection| / |union|.

    A value stores a set's size and the shingles it shares with any other set; the rest cannot be in an intersection.
    """

    def __init__(self, min_similarity: Fraction):
        self.similarity = min_similarity
        self.radius = float(1 - min_similarity)

    def distances(self, left: pa.ChunkedArray, right: pa.ChunkedArray) -> np.ndarray:
        intersection, union = _intersection_and_union_sizes(left, right)
        is_same_item = _field(left, "item")[:, None] == _field(right, "item")
        return np.where(is_same_item, 0.0, 1 - intersection / union)

    def links(self, left: pa.ChunkedArray, right: pa.ChunkedArray) -> np.ndarray:
        """Return the boolean match matrix, partitioning recursively within the task.

        Each left set is assigned to one cell, and each right set to every cell whose window contains it.
        """
        if len(left) * len(right) > _LEAF_PAIRS:
            pivots = self._pivots(left)
            primary_cells = self.distances(left, pivots).argmin(axis=1)
            windows = self._windows(self.distances(right, pivots))
            if (
                _remaining_pair_ratio(primary_cells, windows)
                <= _MAX_REMAINING_PAIR_RATIO
            ):
                matches = np.zeros((len(left), len(right)), bool)
                for cell in np.unique(primary_cells):
                    left_rows = np.flatnonzero(primary_cells == cell)
                    right_rows = np.flatnonzero(windows[:, cell])
                    matches[np.ix_(left_rows, right_rows)] = self.links(
                        left.take(left_rows), right.take(right_rows)
                    )
                return matches
        intersection, union = _intersection_and_union_sizes(left, right)
        return (
            intersection * self.similarity.denominator
            >= union * self.similarity.numerator
        )

    def split(
        self,
        values: pa.ChunkedArray,
        sample: pa.ChunkedArray,
        n_parts: float,
        seed: int,
    ) -> list[Cell]:
        """Partition the values into Voronoi cells around sampled pivots, extending each cell by its window."""
        pivots = self._pivots(
            sample.take(np.random.default_rng(seed).permutation(len(sample)))
        )
        sample_dists = self.distances(sample, pivots)
        if (
            _remaining_pair_ratio(
                sample_dists.argmin(axis=1), self._windows(sample_dists)
            )
            > _MAX_REMAINING_PAIR_RATIO
        ):
            return []
        distances = self.distances(values, pivots)
        primary_cells = distances.argmin(axis=1)
        windows = self._windows(distances)
        return [
            Cell(np.flatnonzero(window), primary_cells[window] == cell)
            for cell, window in enumerate(windows.T)
        ]

    def _pivots(self, values: pa.ChunkedArray) -> pa.ChunkedArray:
        """Greedily select pivots that are far enough apart to lie outside each other's windows."""
        candidates = values[: 4 * _MAX_PIVOTS]
        is_close = (
            self.distances(candidates, candidates)
            <= 2 * self.radius + DISTANCE_TOLERANCE
        )
        selected: list[int] = []
        for candidate in range(len(candidates)):
            if len(selected) < _MAX_PIVOTS and not is_close[candidate, selected].any():
                selected.append(candidate)
        return candidates.take(selected)

    def _windows(self, distances: np.ndarray) -> np.ndarray:
        """Return a mask of the cells in which each set may have a neighbour.

        If x is nearest to pivot p and matches y, then for every pivot q the triangle inequality gives
        d(y, p) <= d(x, p) + radius <= d(x, q) + radius <= d(y, q) + 2 radius.
        """
        return (
            distances
            <= distances.min(axis=1, keepdims=True)
            + 2 * self.radius
            + DISTANCE_TOLERANCE
        )


def _field(values: pa.ChunkedArray, name: str) -> np.ndarray:
    return pc.struct_field(values, name).to_numpy()


def _intersection_and_union_sizes(
    left: pa.ChunkedArray, right: pa.ChunkedArray
) -> tuple[np.ndarray, np.ndarray]:
    intersection = intersection_sizes(
        pc.struct_field(left, "shared"), pc.struct_field(right, "shared")
    )
    return (
        intersection,
        _field(left, "n_shingles")[:, None]
        + _field(right, "n_shingles")
        - intersection,
    )


def _remaining_pair_ratio(primary_cells: np.ndarray, windows: np.ndarray) -> float:
    """Return the fraction of pairs that still need to be compared after a split."""
    return windows.mean(axis=0)[primary_cells].mean()


def _assign_initial_regions(sets: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Assign each set to the regions of its rare shingles' pivots. A pivot is the minimum item containing the shingle.

    Matching sets always share a rare shingle, so both are assigned to the region of its pivot.
    """
    load = ceil(size("shared") / _SHINGLES_PER_LOAD).cast("int")
    rare = sets.select(
        "item",
        load.alias("load"),
        explode(F.slice("shared", 1, col("n_rare"))).alias("shingle"),
    )
    pivots = rare.groupBy("shingle").agg(
        F.min("item").alias("pivot"), count("*").alias("holders")
    )
    pivots = scratch.store(
        pivots.filter(col("holders") > 1).select(
            "shingle", xxhash64("pivot").alias("region")
        )
    )
    return (
        lookup_join(rare, pivots, HotKeys(rare, "shingle"), "item")
        .select("region", "item", "load")
        .distinct()
    )


def jaccard_classes(
    documents: DataFrame,
    min_similarity: float = 0.75,
    shingle_size: int = 5,
    limits: TaskLimits = TaskLimits(),
) -> DataFrame:
    """Cluster ``documents`` (doc_id, text) whose shingle sets have a Jaccard similarity of at least ``min_similarity``.

    A document's set contains its distinct n-grams of ``shingle_size`` words, with A-Z lowercased; a shorter text is
    a single shingle. Initial pivots come from rare shingles. Their regions are split recursively into Voronoi
    cells, first across the cluster and then within tasks, and boundary sets are replicated to every cell whose
    window contains them. No match is missed. The threshold is inclusive and evaluated in integer arithmetic.

    Returns doc_id, n_shingles, component_id (the minimum doc_id in the connected component) and n_links.

    The output has one row per input row. Identical sets, detected by a 64-bit hash, match each other, so duplicate
    rows do too. A text that is null or has no words has an empty set and never matches. Long texts are not
    truncated. The component_id is null only if every doc_id in the component is null. Extra columns are ignored,
    and empty input returns an empty result.
    """
    if not 0 < min_similarity <= 1 or shingle_size < 1:
        raise ValueError(
            "similarity must be above 0 and at most 1, and a shingle needs a word"
        )
    limit_arrow_batch_size(documents)
    threshold = Fraction(min_similarity).limit_denominator(10**6)
    with ScratchDir(documents.sparkSession, "jaccard-join") as scratch:
        rows = documents.select(
            "doc_id", set_summary("text", shingle_size).alias("set")
        )
        rows = scratch.store(rows.select("doc_id", "set.*"))
        sets = scratch.store(
            overlapping_sets(documents.select("text"), rows, shingle_size, threshold)
        )
        items = sets.select(
            "item", "copies", struct("item", "n_shingles", "shared").alias("value")
        )
        links = find_links(
            _assign_initial_regions(sets, scratch),
            items,
            JaccardSpace(threshold),
            limits,
            scratch,
        )
        result = assign_components(rows, links, "doc_id", scratch)
        return materialize(
            result.select("doc_id", "n_shingles", "component_id", "n_links"),
            "jaccard-classes",
        )


def drop_near_duplicates(
    documents: DataFrame, min_similarity: float = 0.75, shingle_size: int = 5
) -> DataFrame:
    """Keep the row with the minimum doc_id in each ``jaccard_classes`` component, preserving all columns.

    Null ids sort first, rows with the same id are distinguished by their text, and duplicate rows are reduced to
    one. Texts that are null or have no words never match, so they are retained.
    """
    tiebreaker = to_json(col("document").dropFields("text"))
    keyed = KeyedRows(
        documents.select(row_key("doc_id", "text"), struct("*").alias("document"))
    ).thinned(1, tiebreaker)
    components = jaccard_classes(
        keyed.select(col("key").alias("doc_id"), "document.text"),
        min_similarity,
        shingle_size,
    )
    canonical_keys = components.filter(col("doc_id") == col("component_id")).select(
        col("doc_id").alias("key")
    )
    # Cast to the stored key's exact type so that the window below reuses the join's partitioning.
    keyed = keyed.withColumn(
        "key", col("key").cast(canonical_keys.schema["key"].dataType)
    )
    row_num = row_number().over(Window.partitionBy("key").orderBy(tiebreaker))
    return (
        keyed.join(canonical_keys, "key", "left_semi")
        .withColumn("copy", row_num)
        .filter("copy = 1")
        .select("document.*")
    )
