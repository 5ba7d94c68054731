"""Substring deduplication using seed-and-extend matching.

Every window of ``min_words`` words selects its word n-gram with the minimum hash as its *anchor*
(winnowing; Schleimer et al., 2003). Identical windows select the same anchor at the same offset, so every
duplicate contains a *seed*: an anchor that occurs more than once. Only the text around seeds is compared.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    inline,
    pmod,
    struct,
    xxhash64,
)

from loanstrata.llm.arrays import (
    to_list_array,
    chain,
    coverage_mask,
    mix,
    lengths_to_offsets,
    concat_ranges,
)
from loanstrata.llm.batches import (
    to_struct_array,
    limit_arrow_batch_size,
    map_groups,
    slice_batches,
    make_text_udf,
    text_slices,
)
from loanstrata.llm.row_keys import KeyedRows, row_key
from loanstrata.llm.scratch import ScratchDir, materialize
from loanstrata.llm.words import TokenizedTexts, to_binary_array
from loanstrata.operators.skew import HotKeys, lookup_join

_SPANS_SCHEMA = "ARRAY<STRUCT<start: INT, stop: INT>>"
ADDED_COLUMNS = ("n_words", "n_removed", "removed_spans")


@dataclass(frozen=True)
class _AnchorMatcher:
    """Executor-side matching for anchors of ``anchor_words`` words in windows of ``min_words`` words."""

    min_words: int
    anchor_words: int

    @property
    def reach(self) -> int:
        """The number of words a seed must be extended by, left and right combined."""
        return self.min_words - self.anchor_words

    def anchors(self, texts: pa.Array) -> pa.Array:
        """Return the fingerprint and word position of each text's anchors, breaking hash ties by leftmost position."""
        words = TokenizedTexts(texts)
        starts, fingerprints = words.grams(self.anchor_words)
        # Store the position in the low bits so that the sliding minimum also gives the argmin.
        minima = fingerprints >> np.uint64(32) << np.uint64(32) | np.arange(
            len(starts), dtype=np.uint64
        )
        width = 1
        while width <= self.reach:
            step = min(width, self.reach + 1 - width)
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        text_idx = words.text_of[starts]
        minima = minima[text_idx[: len(minima)] == text_idx[self.reach :]] & np.uint64(
            2**32 - 1
        )
        selected = minima.astype(np.int64)
        selected = selected[np.diff(selected, prepend=-1) > 0]
        positions = (starts[selected] - words.first[text_idx[selected]]).astype(
            np.int32
        )
        anchors = to_struct_array(
            anchor=fingerprints[selected].view(np.int64), position=positions
        )
        return to_list_array(
            lengths_to_offsets(np.bincount(text_idx[selected], minlength=len(texts))),
            anchors,
        )

    def surroundings(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Emit one row per seed with the ``context`` its windows can cover, including ``before`` words to its left."""
        for batch in slice_batches(
            batch.filter(batch["seeds"].is_valid()) for batch in batches
        ):
            words, seeds = TokenizedTexts(batch["text"]), batch["seeds"].flatten()
            text_idx = pc.list_parent_indices(batch["seeds"]).to_numpy()
            positions = seeds.field("position").to_numpy()
            n_before = np.minimum(positions, self.reach)
            stop = np.minimum(positions + self.min_words, words.counts[text_idx])
            byte_starts = words.starts[words.first[text_idx] + positions - n_before]
            lengths = words.stops[words.first[text_idx] + stop - 1] - byte_starts
            data = words.data.tobytes()
            byte_ranges = zip(byte_starts.tolist(), (byte_starts + lengths).tolist())
            yield pa.record_batch(
                {
                    "key": batch["key"].take(text_idx),
                    **{
                        name: seeds.field(name)
                        for name in ("position", "group", "divided")
                    },
                    "before": n_before,
                    "context": pa.array(
                        [data[start:stop] for start, stop in byte_ranges], pa.binary()
                    ),
                }
            )

    def extend(self, seeds: pa.Table) -> Iterator[pa.Table]:
        """Extend all occurrences of each seed word by word in both directions, without pairwise comparisons.

        Two occurrences match over a window if their cumulative fingerprints are equal. An occurrence's span is
        the union of its matching windows of ``min_words``. If a frequent seed was split across tasks, one
        occurrence of each distinct window is also emitted with a ``witness`` hash for matching across groups.
        """
        words = TokenizedTexts(seeds["context"].combine_chunks())
        positions = seeds["position"].to_numpy()
        n_before = seeds["before"].to_numpy()
        is_split = seeds["divided"].to_numpy()
        n_after = words.counts - n_before - self.anchor_words
        anchor_starts = words.first[:-1] + n_before
        groups = seeds["group"].to_numpy().view(np.uint64)

        def extend_hashes(fingerprints: np.ndarray, offset: int) -> np.ndarray:
            return chain(
                fingerprints, words.hashes.take(anchor_starts + offset, mode="clip")
            )

        def build_spans(
            rows: np.ndarray,
            left: np.ndarray | int,
            right: np.ndarray | int,
            witness: pa.Array,
        ) -> pa.Table:
            start = positions[rows] - left
            stop = positions[rows] + self.anchor_words + right
            span = to_struct_array(
                start=start.astype(np.int32), stop=stop.astype(np.int32)
            )
            return pa.table(
                {"key": seeds["key"].take(rows), "span": span, "witness": witness}
            )

        right_hashes = [np.zeros(len(seeds), np.uint64)]
        for offset in range(self.min_words):
            right_hashes.append(extend_hashes(right_hashes[-1], offset))
        left_hashes = right_hashes[0]
        max_left = np.full(len(seeds), -1)
        max_right = np.full(len(seeds), -1)
        for left in range(self.reach + 1):
            right = self.reach - left
            rows = np.flatnonzero((n_before >= left) & (n_after >= right))
            window_hashes = chain(
                mix(left_hashes[rows]), right_hashes[self.anchor_words + right][rows]
            )
            codes, _ = pd.factorize(window_hashes + groups[rows])
            matched = rows[np.bincount(codes)[codes] > 1]
            max_left[matched], max_right[matched] = left, np.maximum(
                max_right[matched], right
            )
            is_witness = is_split[rows] & (
                np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
            )
            yield build_spans(
                rows[is_witness],
                left,
                right,
                pa.array(window_hashes[is_witness].view(np.int64)),
            )
            left_hashes = extend_hashes(left_hashes, -left - 1)
        rows = np.flatnonzero(max_left >= 0)
        yield build_spans(
            rows, max_left[rows], max_right[rows], pa.nulls(len(rows), pa.int64())
        )


def _remove_spans_from_slice(texts: pa.Array, spans: pa.Array) -> pa.Array:
    words, text_idx, flat_spans = (
        TokenizedTexts(texts),
        pc.list_parent_indices(spans).to_numpy(),
        spans.flatten(),
    )
    removed = coverage_mask(
        len(words),
        *(
            words.first[text_idx] + flat_spans.field(bound).to_numpy()
            for bound in ("start", "stop")
        ),
    )

    # Merge adjacent or overlapping spans into maximal spans.
    continues_span = np.zeros(len(words) + 1, bool)
    continues_span[1:-1] = removed[:-1] & removed[1:] & (np.diff(words.text_of) == 0)
    span_first = np.flatnonzero(removed & ~continues_span[:-1])
    span_last = np.flatnonzero(removed & ~continues_span[1:])
    text_idx = words.text_of[span_first]
    text_first = words.first[text_idx]
    merged = to_struct_array(
        start=(span_first - text_first).astype(np.int32),
        stop=(span_last + 1 - text_first).astype(np.int32),
    )

    # Remove each span with its trailing whitespace. At the end of a text, remove its leading whitespace too.
    padding = words.text_offsets[1:] - 1
    is_last = span_last + 1 == words.first[text_idx + 1]
    prev_word_stop = np.where(
        span_first > text_first,
        words.stops[span_first - 1],
        words.text_offsets[text_idx],
    )
    byte_starts = np.where(is_last, prev_word_stop, words.starts[span_first])
    byte_stops = np.where(
        is_last, padding[text_idx], words.starts.take(span_last + 1, mode="clip")
    )
    delete_idx = np.concatenate(
        [concat_ranges(byte_starts, byte_stops - byte_starts), padding]
    )
    lengths = (
        np.diff(words.text_offsets)
        - 1
        - np.bincount(text_idx, byte_stops - byte_starts, len(texts)).astype(np.int64)
    )
    deduped_texts = to_binary_array(
        np.delete(words.data, delete_idx), lengths_to_offsets(lengths)
    ).view(pa.string())
    return to_struct_array(
        text=pc.if_else(texts.is_valid(), deduped_texts, None),
        n_words=words.counts,
        n_removed=words.count_words(removed),
        removed_spans=to_list_array(
            lengths_to_offsets(np.bincount(text_idx, minlength=len(texts))), merged
        ),
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.concat_arrays(
        [
            _remove_spans_from_slice(texts[chunk], spans[chunk])
            for chunk in text_slices(texts)
        ]
    )


def _find_seeds(df: DataFrame, matcher: _AnchorMatcher, group_size: int) -> DataFrame:
    """Find each document's seeds. An anchor's occurrences share a ``group``, or are salted into several if too many."""
    winnow_udf = make_text_udf(
        matcher.anchors, "ARRAY<STRUCT<anchor: BIGINT, position: INT>>"
    )
    with ScratchDir(df.sparkSession, "anchors") as scratch:
        anchors = scratch.store(df.select("key", inline(winnow_udf("text"))))
        counts = scratch.store(
            anchors.groupBy("anchor").count().where(col("count") > 1)
        )
        occurrence_key = struct("key", "position")
        n_groups = ceil(col("count") / group_size)
        group = xxhash64("anchor", pmod(xxhash64(occurrence_key), n_groups))
        seed = struct("position", group.alias("group"), (n_groups > 1).alias("divided"))
        seeds = lookup_join(
            anchors, counts, HotKeys.counted(counts, "anchor", "count"), occurrence_key
        )
        return materialize(
            seeds.groupBy("key").agg(collect_set(seed).alias("seeds")), "seeds"
        )


def remove_duplicate_passages(
    documents: DataFrame,
    min_words: int = 35,
    anchor_words: int = 12,
    group_size: int = 4096,
) -> DataFrame:
    """Remove every duplicated passage of at least ``min_words`` words from ``documents`` (doc_id, text).

    All occurrences are removed, both within and across documents, and all are detected on the original input.
    Words are compared verbatim, using 64-bit fingerprints. ``anchor_words`` and ``group_size``, the number of
    occurrences of one seed that a task extends together, affect performance but never the result.

    Returns all input columns with the remaining ``text``, plus n_words, n_removed and removed_spans (the maximal
    duplicate spans as zero-based, half-open word ranges), which overwrite input columns of the same names.

    Each input row produces one output row. Texts without duplicates, including short, empty and null ones, are
    unchanged. Long texts are not truncated. Identical rows count as duplicates of each other, and a null or
    non-unique doc_id has no effect. Empty input produces empty output.
    """
    if not 1 <= anchor_words <= min_words:
        raise ValueError("an anchor needs between one word and min_words")
    limit_arrow_batch_size(documents)
    matcher = _AnchorMatcher(min_words, anchor_words)
    documents = documents.drop(*ADDED_COLUMNS)
    passthrough = struct("*").dropFields("text").alias("others")
    # Both joins below read all columns of this DataFrame, so Spark reuses a single shuffle of the texts.
    df = documents.select(row_key("doc_id", "text"), "text", passthrough)
    key_ddl = f"key {df.schema['key'].dataType.simpleString()}"

    keyed_rows = KeyedRows(df)
    # Two copies of a row are enough to mark all of its passages as duplicates.
    capped_df = keyed_rows.thinned(copies=2)
    seeded_df = capped_df.join(
        _find_seeds(capped_df, matcher, group_size), "key", "left"
    )
    contexts = seeded_df.mapInArrow(
        matcher.surroundings,
        f"{key_ddl}, position INT, group BIGINT, divided BOOLEAN, before INT, context BINARY",
    )
    matches = map_groups(
        contexts,
        "group",
        matcher.extend,
        f"{key_ddl}, span STRUCT<start: INT, stop: INT>, witness BIGINT",
    )
    # Each group of a split seed emits one witness per distinct passage, so a witness seen twice marks a duplicate.
    witness_window = Window.partitionBy(coalesce("witness", xxhash64("key")))
    matches = matches.withColumn("seen", count("*").over(witness_window)).where(
        col("witness").isNull() | (col("seen") > 1)
    )
    spans = matches.groupBy("key").agg(collect_set("span").alias("spans"))

    remove_udf = arrow_udf(
        _remove_spans,
        f"text STRING, n_words BIGINT, n_removed BIGINT, removed_spans {_SPANS_SCHEMA}",
    )
    # Without this, a downstream filter makes Spark evaluate the UDF twice, in two Python workers per task.
    remove_udf = remove_udf.asNondeterministic()
    result = keyed_rows.joined(spans).select(
        "others", remove_udf("text", "spans").alias("cut")
    )
    columns = [
        col("cut" if name.lower() == "text" else "others")[name].alias(name)
        for name in documents.columns
    ]
    return result.select(*columns, *[f"cut.{name}" for name in ADDED_COLUMNS])
