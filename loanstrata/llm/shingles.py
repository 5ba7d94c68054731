"""Word shingling, and an inverted index that finds candidate shingle sets for a similarity join.

Nearly all document pairs are disjoint and have Jaccard distance 1, so pivots cannot separate them.
Global shingle frequencies show which sets can have a near duplicate, and which sets to compare them with.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, lit, pmod

from loanstrata.llm.arrays import (
    to_list_array,
    chain,
    iter_group_indices,
    mix,
    lengths_to_offsets,
    pack,
    unpack,
)
from loanstrata.llm.batches import to_struct_array, slice_batches, make_text_udf
from loanstrata.llm.words import TokenizedTexts
from loanstrata.operators.sizing import shuffle_partitions

# Two sets of 1,000 shingles have a fingerprint collision once in 280 million comparisons.
SHINGLE_BITS = 48
# Number of (shingle, set) postings that a task counts at a time, and that it buffers before flushing.
POSTINGS_PER_BUCKET = 1_500_000
# A shingle is hot at 1/16 of a bucket's postings. The sample is sized to contain such a shingle about 50 times.
_HOT_SHARE, _HOT_HITS = 16, 50

_BUCKET_SCHEMA = "bucket INT, item BINARY, repeats BINARY"


class ShingleSets:
    """The distinct shingles of each text in a batch, and a 64-bit digest of each set."""

    def __init__(self, texts: pa.Array, size: int):
        words = TokenizedTexts(pc.ascii_lower(texts))
        starts, fingerprints = words.grams(size)
        short_idx = np.flatnonzero((words.counts > 0) & (words.counts < size))
        short_hashes = np.zeros(len(short_idx), np.uint64)
        for offset in range(size - 1):
            has_word = words.counts[short_idx] > offset
            short_hashes[has_word] = chain(
                short_hashes[has_word],
                words.hashes[words.first[short_idx[has_word]] + offset],
            )
        insert_idx = np.searchsorted(starts, words.first[short_idx])
        text_idx = np.insert(words.text_of[starts], insert_idx, short_idx)
        fingerprints = np.insert(fingerprints, insert_idx, mix(short_hashes))

        is_first = (
            ~pd.Series(fingerprints + text_idx.astype(np.uint64))
            .duplicated()
            .to_numpy()
        )
        self.text_of = text_idx[is_first]
        fingerprints = fingerprints[is_first]
        self.shingles = (fingerprints >> np.uint64(64 - SHINGLE_BITS)).astype(np.int64)
        self.sizes = np.bincount(self.text_of, minlength=len(texts))
        self.digests = np.zeros(len(texts), np.int64)
        np.add.at(self.digests, self.text_of, fingerprints.view(np.int64))


def set_summary(text_col: str, size: int) -> Column:
    """Return a struct of a text's ``n_shingles`` and its shingle set digest ``item``, which is null for an empty set."""

    def summarize(texts: pa.Array) -> pa.Array:
        sets = ShingleSets(texts, size)
        return to_struct_array(
            n_shingles=sets.sizes, item=pa.array(sets.digests, mask=sets.sizes == 0)
        )

    return make_text_udf(summarize, "n_shingles BIGINT, item BIGINT")(text_col)


def overlapping_sets(
    texts: DataFrame, summaries: DataFrame, size: int, threshold: Fraction
) -> DataFrame:
    """Find the distinct sets with enough shared shingles to possibly reach the Jaccard similarity ``threshold``.

    ``summaries`` holds the ``set_summary`` of each row in ``texts``. Returns item, copies, n_shingles, shared (the
    shingles that also occur in another set, rarest first) and n_rare, the prefix filter length. Any two matching
    sets have a shingle in common among their first ``n_rare``.
    """
    n_postings = summaries.agg(F.sum("n_shingles")).first()[0] or 1
    buckets = max(
        shuffle_partitions(texts), math.ceil(n_postings / POSTINGS_PER_BUCKET)
    )
    hot = _hot_shingles(texts, size, n_postings, buckets)
    postings = texts.select("text").mapInArrow(
        partial(_emit_postings, size=size, buckets=buckets, hot=hot),
        f"{_BUCKET_SCHEMA}, high BINARY, low BINARY, rest BINARY",
    )

    def count_shingles(table: pa.Table) -> pa.Table:
        return _count_bucket(table, buckets, hot)

    def build_candidates(shared_postings: pa.Table, sets: pa.Table) -> pa.Table:
        return _gather_sets(shared_postings, sets, threshold)

    shared_postings = postings.groupBy("bucket").applyInArrow(
        count_shingles, f"{_BUCKET_SCHEMA}, shingle BINARY, holders BINARY"
    )
    sets = (
        summaries.where(col("item").isNotNull())
        .groupBy("item", "n_shingles")
        .agg(count("*").alias("copies"))
    )
    sets = sets.withColumn("bucket", pmod("item", lit(buckets)).cast("int"))
    schema = "item BIGINT, copies BIGINT, n_shingles BIGINT, shared ARRAY<BIGINT>, n_rare BIGINT"
    return (
        shared_postings.groupBy("bucket")
        .cogroup(sets.groupBy("bucket"))
        .applyInArrow(build_candidates, schema)
    )


def _hot_shingles(
    texts: DataFrame, size: int, n_postings: int, buckets: int
) -> pd.Series:
    """Estimate the document frequency of shingles that would skew a bucket. This affects the plan, not the matches."""

    def extract_shingles(batch: pa.Array) -> pa.Array:
        sets = ShingleSets(batch, size)
        return to_list_array(lengths_to_offsets(sets.sizes), sets.shingles)

    max_hot_shingles = _HOT_SHARE * buckets
    fraction = min(1.0, _HOT_HITS * max_hot_shingles / n_postings)
    sample = texts.sample(fraction, seed=0)
    sample = sample.select(
        explode(make_text_udf(extract_shingles, "ARRAY<BIGINT>")("text")).alias(
            "shingle"
        )
    )
    counts = sample.groupBy("shingle").count().where(col("count") >= _HOT_HITS)
    counts = counts.orderBy(desc("count"), "shingle").limit(max_hot_shingles).toArrow()
    return pd.Series(
        np.ceil(counts["count"].to_numpy() / fraction).astype(np.int64),
        counts["shingle"].to_numpy(),
    )


def _pack_by_bucket(
    bucket_ids: np.ndarray, items: np.ndarray, **columns: np.ndarray
) -> pa.Table:
    """Return one row per bucket, with the bucket's values of each column packed as binary.

    Digests do not compress, so ``item`` is run-length encoded, with the run lengths in ``repeats``.
    """
    bucket_rows = dict(
        iter_group_indices(
            bucket_ids.astype(np.min_scalar_type(bucket_ids.max(initial=0)))
        )
    )
    packed: dict[str, list[bytes]] = {
        name: [] for name in ("item", "repeats", *columns)
    }
    for indices in bucket_rows.values():
        bucket_items = items[indices]
        run_starts = np.flatnonzero(
            np.concatenate([[True], bucket_items[1:] != bucket_items[:-1]])
        )
        packed["item"].append(pack(bucket_items[run_starts]))
        packed["repeats"].append(pack(np.diff(run_starts, append=len(bucket_items))))
        for name, values in columns.items():
            packed[name].append(pack(values[indices]))
    arrays = {name: pa.array(values, pa.binary()) for name, values in packed.items()}
    return pa.table({"bucket": pa.array(bucket_rows, pa.int32()), **arrays})


def _unpack_items(table: pa.Table) -> np.ndarray:
    return np.repeat(_unpack_column(table["item"]), _unpack_column(table["repeats"]))


def _unpack_column(column: pa.ChunkedArray) -> np.ndarray:
    return np.concatenate(
        [np.empty(0, np.int64), *(unpack(blob.as_py(), np.int64) for blob in column)]
    )


def _byte_aligned_range(buckets: int) -> int:
    """Return the range of the whole bytes in ``shingle // buckets``. The leftover high bits compress better separately."""
    return 256 ** int((SHINGLE_BITS - math.log2(buckets)) // 8)


def _emit_postings(
    batches: Iterable[pa.RecordBatch], size: int, buckets: int, hot: pd.Series
) -> Iterator[pa.RecordBatch]:
    """Emit postings bucketed by shingle, deduplicating sets within the task. Hot shingles are bucketed by set instead."""
    seen: set[int] = set()
    buffer: list[np.ndarray] = []

    def flush() -> list[pa.RecordBatch]:
        shingles, items = np.concatenate(buffer, axis=1)
        buffer.clear()
        bucket_keys = np.where(hot.index.get_indexer(shingles) >= 0, items, shingles)
        # The remainder equals the bucket id except for hot shingles, so as its own column it compresses to almost nothing.
        quotients, remainders = np.divmod(shingles, buckets)
        high, low = np.divmod(quotients, _byte_aligned_range(buckets))
        return _pack_by_bucket(
            bucket_keys % buckets, items, high=high, low=low, rest=remainders
        ).to_batches()

    for batch in slice_batches(batches):
        sets = ShingleSets(batch["text"], size)
        is_new = np.zeros(len(batch), bool)
        for row, digest in enumerate(sets.digests.tolist()):
            is_new[row] = digest not in seen
            seen.add(digest)
        buffer.append(
            np.stack([sets.shingles, sets.digests[sets.text_of]]).compress(
                is_new[sets.text_of], axis=1
            )
        )
        if sum(chunk.shape[1] for chunk in buffer) >= POSTINGS_PER_BUCKET:
            yield from flush()
    if buffer:
        yield from flush()


def _count_bucket(table: pa.Table, buckets: int, hot: pd.Series) -> pa.Table:
    """Count the sets containing each shingle in a bucket, and rebucket the shared shingles by set."""
    shingles = (
        _unpack_column(table["high"]) * _byte_aligned_range(buckets)
        + _unpack_column(table["low"])
    ) * buckets
    shingles += _unpack_column(table["rest"])
    items = _unpack_items(table)
    codes, uniques = pd.factorize(shingles)
    hot_freqs = hot.reindex(uniques, fill_value=0).to_numpy()
    candidates = np.flatnonzero(((np.bincount(codes) > 1) | (hot_freqs > 0))[codes])
    # Deduplicate postings, since each task that reads a copy of a set emits them once.
    candidates = candidates[
        ~pd.DataFrame({"code": codes[candidates], "item": items[candidates]})
        .duplicated()
        .to_numpy()
    ]
    freqs = np.where(
        hot_freqs > 0, hot_freqs, np.bincount(codes[candidates], minlength=len(uniques))
    )[codes[candidates]]
    shared = candidates[freqs > 1]
    return _pack_by_bucket(
        items[shared] % buckets,
        items[shared],
        shingle=shingles[shared],
        holders=freqs[freqs > 1],
    )


def _gather_sets(postings: pa.Table, sets: pa.Table, threshold: Fraction) -> pa.Table:
    shingles = _unpack_column(postings["shingle"])
    items = _unpack_items(postings)
    freqs = _unpack_column(postings["holders"])
    set_idx = pd.Index(sets["item"].to_numpy()).get_indexer(items)
    n_shared = np.bincount(set_idx, minlength=len(sets))
    min_overlap = -(
        -sets["n_shingles"].to_numpy() * threshold.numerator // threshold.denominator
    )
    prefix_len = n_shared - min_overlap + 1
    selected = np.flatnonzero(prefix_len[set_idx] > 0)
    order = selected[
        np.lexsort((shingles[selected], freqs[selected], set_idx[selected]))
    ]
    candidates = sets.filter(prefix_len > 0).select(["item", "copies", "n_shingles"])
    candidates = candidates.append_column(
        "shared",
        to_list_array(lengths_to_offsets(n_shared[prefix_len > 0]), shingles[order]),
    )
    return candidates.append_column("n_rare", pa.array(prefix_len[prefix_len > 0]))
