"""Byte-level BPE tokenization that encodes each distinct word in a corpus only once.

Texts are split into pre-tokens (*words*). Words are deduplicated across the corpus and encoded, and their
token ids are joined back to each occurrence. Frequent words would be hot keys in that join, so a bounded
number of them are broadcast; the rest go through a shuffle join.
"""

from __future__ import annotations

import base64
import heapq
import sys
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    floor,
    log2,
    make_valid_utf8,
    octet_length,
    posexplode,
    sort_array,
    struct,
)

from loanstrata.llm.arrays import (
    to_list_array,
    chain,
    flatten_lists,
    mix,
    lengths_to_offsets,
    pack,
    unpack,
)
from loanstrata.llm.batches import (
    limit_arrow_batch_size,
    slice_batches,
    slices,
    make_text_udf,
)
from loanstrata.llm.row_keys import KeyedRows, row_key
from loanstrata.llm.scratch import ScratchDir, materialize
from loanstrata.llm.words import (
    WHITE_SPACE,
    byte_set,
    to_bytes_and_offsets,
    to_binary_array,
)
from loanstrata.operators.skew import HotKeys, lookup_join

# The pre-tokenization pattern used by the public 50,000-token byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The contraction suffixes and character classes that the pattern distinguishes.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_SPACE, _LETTER, _NUMBER = 1, 2, 3

# Possible UTF-8 lead bytes of a Unicode whitespace character.
_WHITESPACE_LEAD_BYTES = byte_set(WHITE_SPACE + b"\xc2\xe1\xe2\xe3")
# Maximum byte length and minimum occurrence count for a word to be broadcast.
_MOST_FREQUENT_BYTES, _LEAST_FREQUENT_USES = 24, 8
_WORD_COUNT_FLUSH_SIZE = 1_000_000
_ID_BATCH_SIZE = 1 << 20


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from token bytes to ranks, which also serve as token ids, and the pre-tokenization pattern.

    Like all public patterns, ``pattern`` must start a word at every space followed by a non-whitespace character.
    """

    ranks: Mapping[bytes, int]
    pattern: str = SPLIT_PATTERN

    @classmethod
    def read(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Load a ``.tiktoken`` file, in which each line holds a base64-encoded token, a space and its rank."""
        lines = (
            line.rpartition(b" ")
            for line in Path(path).read_bytes().splitlines()
            if line
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, _, rank in lines}, pattern
        )

    def token_bytes(self) -> pa.Array:
        """Return a lookup table of token bytes, indexed by token id."""
        id_to_token = {rank: token for token, rank in self.ranks.items()}
        return pa.array(
            [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)], pa.binary()
        )


def merge_pairs(word: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode a word by merging the lowest-ranked adjacent pair, leftmost first, until no pair forms a token."""
    if word in ranks:
        return [ranks[word]]
    size = len(word)
    stops = list(range(1, size + 1))
    prev_starts = list(range(-1, size))
    heap = [
        (ranks[pair], i, i + 1, i + 2)
        for i in range(size - 1)
        if (pair := word[i : i + 2]) in ranks
    ]
    heapq.heapify(heap)
    while heap:
        _, start, middle, stop = heapq.heappop(heap)
        if stops[start] != middle or stops[middle] != stop:
            continue
        stops[start], stops[middle], prev_starts[stop] = stop, 0, start
        if start > 0 and (pair := word[prev_starts[start] : stop]) in ranks:
            heapq.heappush(heap, (ranks[pair], prev_starts[start], start, stop))
        if stop < size and (pair := word[start : stops[stop]]) in ranks:
            heapq.heappush(heap, (ranks[pair], start, stop, stops[stop]))
    return [ranks[word[start:stop]] for start, stop in enumerate(stops) if stop]


def _safe_boundary_mask(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Mark spaces followed by non-whitespace in the same text. The mask has one entry per byte, plus the end."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[: len(data[1:])] = (data[:-1] == 32) & ~_WHITESPACE_LEAD_BYTES[data[1:]]
    is_boundary[offsets - 1] = False
    return is_boundary


def _split_chunks(chunks: pa.Array, pattern: str) -> pa.ListArray:
    """Split each chunk into words. Consecutive chunks that meet at a safe boundary share one regex call."""
    data, offsets = to_bytes_and_offsets(chunks)
    segment_offsets = np.union1d(
        0, offsets[~_safe_boundary_mask(data, offsets)[offsets]]
    )
    findall = regex.compile(pattern).findall
    words = []
    for segment in to_binary_array(data, segment_offsets).to_pylist():
        words += findall(segment.decode(), concurrent=False)
    words = pa.array(words, pa.string()).view(pa.binary())
    _, word_offsets = to_bytes_and_offsets(words)
    if word_offsets[-1] != len(data):
        raise ValueError("the split pattern has to match every character")
    return to_list_array(np.searchsorted(word_offsets, offsets), words)


def _boundaries_by_pattern(
    data: np.ndarray, offsets: np.ndarray, pattern: str
) -> np.ndarray:
    """Return the starting byte offset of each word, followed by the end offset."""
    # Split at guaranteed word boundaries and deduplicate, so that each distinct chunk is matched only once.
    is_boundary = _safe_boundary_mask(data, offsets)
    is_boundary[offsets] = True
    chunks = to_binary_array(data, np.flatnonzero(is_boundary)).dictionary_encode()
    chunk_words = _split_chunks(chunks.dictionary, pattern)
    lengths = pa.ListArray.from_arrays(
        chunk_words.offsets, pc.binary_length(chunk_words.flatten())
    )
    return lengths_to_offsets(lengths.take(chunks.indices).flatten().to_numpy())


@cache
def _char_class_table() -> pa.Array:
    """Build a lookup table from code point to character class, with 0 for unclassified characters."""
    characters = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    char_classes = np.zeros(len(characters), np.uint8)
    for char_class, class_pattern in {
        _SPACE: r"\s+",
        _LETTER: r"\p{L}+",
        _NUMBER: r"\p{N}+",
    }.items():
        for match in regex.finditer(class_pattern, characters):
            char_classes[match.start() : match.end()] = char_class
    return pa.array(char_classes)


def _boundaries_by_char_class(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute the word boundaries of ``SPLIT_PATTERN`` from adjacent characters, without running the regex."""
    code_points = np.frombuffer(
        (data.tobytes().decode() + "\0").encode("utf-32-le"), "<u4"
    )
    is_lead_byte = np.append(data & 0xC0 != 0x80, True)
    is_boundary = np.zeros(len(is_lead_byte), bool)
    is_boundary[offsets] = True
    continues_text = ~is_boundary[is_lead_byte]
    char_classes = _char_class_table().take(code_points).to_numpy()
    is_word_start = ~continues_text
    is_word_start[1:] |= char_classes[1:] != char_classes[:-1]

    # The last whitespace character before non-whitespace starts a word. A plain space attaches to what follows.
    is_last_space = (
        (char_classes[:-1] == _SPACE) & is_word_start[1:] & continues_text[1:]
    )
    is_word_start[:-1] |= is_last_space
    is_word_start[1:] &= ~(is_last_space & (code_points[:-1] == ord(" ")))

    apostrophes = np.flatnonzero(is_word_start & (code_points == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for i, letter in enumerate(suffix, 1):
            matches = matches[
                (code_points[matches + i] == ord(letter)) & continues_text[matches + i]
            ]
        is_word_start[matches + 1], is_word_start[matches + 1 + len(suffix)] = (
            False,
            True,
        )

    is_boundary[is_lead_byte] = is_word_start
    return np.flatnonzero(is_boundary)


def _hash_to_buckets(words: pa.Array, n_buckets: int) -> np.ndarray:
    """Hash words into buckets by their length and first ``_MOST_FREQUENT_BYTES`` bytes."""
    data, offsets = to_bytes_and_offsets(words)
    hashes = np.diff(offsets).astype(np.uint64)
    last_offsets = offsets[1:] - 1
    for i in range(_MOST_FREQUENT_BYTES):
        hashes = chain(hashes, data.take(np.minimum(offsets[:-1] + i, last_offsets)))
    return (mix(hashes) % np.uint64(n_buckets)).astype(np.int64)


class _FrequentWords:
    """Hash index of the broadcast words, built once so that each batch probes only the matching buckets."""

    def __init__(self, words: pa.Array):
        self._words = words
        self._n_buckets = 2 * len(words) + 1
        buckets = _hash_to_buckets(words, self._n_buckets)
        self._by_bucket = np.argsort(buckets).astype(np.int32)
        self._first = lengths_to_offsets(
            np.bincount(buckets, minlength=self._n_buckets)
        ).astype(np.int32)

    def numbers_of(self, words: pa.Array) -> np.ndarray:
        """Return each word's 1-based index, or 0 for a rare word."""
        buckets = _hash_to_buckets(words, self._n_buckets)
        rows, candidates = flatten_lists(
            to_list_array(self._first, self._by_bucket).take(buckets)
        )
        is_match = pc.equal(words.take(rows), self._words.take(candidates)).to_numpy(
            zero_copy_only=False
        )
        indices = np.zeros(len(words), np.int32)
        indices[rows[is_match]] = candidates[is_match] + 1
        return indices


class _PreTokens:
    """Dictionary-encoded pre-tokens: ``codes`` index into ``distinct``, and ``first`` holds each text's offset."""

    def __init__(self, texts: pa.Array, pattern: str):
        data, offsets = to_bytes_and_offsets(texts)
        boundaries = (
            _boundaries_by_char_class(data, offsets)
            if pattern == SPLIT_PATTERN
            else _boundaries_by_pattern(data, offsets, pattern)
        )
        encoded = to_binary_array(data, boundaries).dictionary_encode()
        self.distinct = encoded.dictionary
        self.codes = encoded.indices.to_numpy()
        self.first = np.searchsorted(boundaries, offsets)

    def numbers(self, frequent: _FrequentWords) -> np.ndarray:
        """Return each word's 1-based index among the frequent words, or 0 for a rare word."""
        return frequent.numbers_of(self.distinct)[self.codes]


def _count_words(
    batches: Iterable[pa.RecordBatch], pattern: str
) -> Iterator[pa.RecordBatch]:
    counts: list[pa.Table] = []

    def flush_counts() -> list[pa.RecordBatch]:
        totals = (
            pa.concat_tables(counts)
            .group_by("word", use_threads=False)
            .aggregate([("uses", "sum")])
        )
        counts.clear()
        return (
            totals.select(["word", "uses_sum"])
            .rename_columns(["word", "uses"])
            .to_batches()
        )

    for batch in slice_batches(batches):
        words = _PreTokens(batch["text"], pattern)
        counts.append(
            pa.table({"word": words.distinct, "uses": np.bincount(words.codes)})
        )
        if sum(map(len, counts)) >= _WORD_COUNT_FLUSH_SIZE:
            yield from flush_counts()
    if counts:
        yield from flush_counts()


def encode_distinct_words(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each distinct word in the corpus with its occurrence count (``uses``) and token ``ids``."""
    ranks = documents.sparkSession.sparkContext.broadcast(dict(vocabulary.ranks))

    def encode_words(words: pa.Array) -> pa.Array:
        return pa.array(
            [merge_pairs(word, ranks.value) for word in words.to_pylist()],
            pa.list_(pa.int32()),
        )

    count_words = partial(_count_words, pattern=vocabulary.pattern)
    words = documents.select("text").mapInArrow(count_words, "word BINARY, uses BIGINT")
    words = words.groupBy("word").agg(F.sum("uses").alias("uses"))
    return words.withColumn("ids", make_text_udf(encode_words, "ARRAY<INT>")("word"))


def _frequent_word_filter(words: DataFrame, max_words: int) -> Column:
    """Build a predicate for at most ``max_words`` short, frequent words, using a histogram to avoid a global sort."""
    is_eligible = (octet_length("word") <= _MOST_FREQUENT_BYTES) & (
        col("uses") >= _LEAST_FREQUENT_USES
    )
    frequency_bin = floor(8 * log2("uses"))
    histogram = sorted(
        words.filter(is_eligible).groupBy(frequency_bin).count().collect(), reverse=True
    )
    within_limit = np.cumsum([count for _, count in histogram]) <= max_words
    return is_eligible & frequency_bin.isin(
        [bin_id for (bin_id, _), fits in zip(histogram, within_limit) if fits]
    )


def _rare_words(texts: pa.Array, pattern: str, frequent: Broadcast) -> pa.Array:
    """Return each text's rare words in order of occurrence."""
    words = _PreTokens(texts, pattern)
    rare_positions = np.flatnonzero(words.numbers(frequent.value) == 0)
    return to_list_array(
        np.searchsorted(rare_positions, words.first),
        words.distinct.take(words.codes[rare_positions]),
    )


def _pack_word_indices(texts: pa.Array, pattern: str, frequent: Broadcast) -> pa.Array:
    """Encode each text as compressed word indices, which roughly halves the shuffle size compared with raw text."""
    words = _PreTokens(texts, pattern)
    indices = words.numbers(frequent.value)
    return pa.array(
        [
            pack(indices[start:stop])
            for start, stop in zip(words.first, words.first[1:])
        ],
        pa.binary(),
    )


def _assemble_token_ids(
    packed_indices: pa.Array, rare_ids: pa.Array, frequent_ids: pa.Array
) -> pa.Array:
    """Concatenate the token ids of each text's frequent and rare words in their original order."""
    per_text = [unpack(packed, np.int32) for packed in packed_indices.to_pylist()]
    lookup_indices = np.concatenate(per_text) - 1
    rare_word_ids = rare_ids.flatten().cast(frequent_ids.type)
    lookup_indices[lookup_indices < 0] = len(frequent_ids) + np.arange(
        len(rare_word_ids)
    )
    ids = pa.concat_arrays([frequent_ids, rare_word_ids]).take(lookup_indices)
    return to_list_array(
        ids.offsets.to_numpy()[
            lengths_to_offsets([len(indices) for indices in per_text])
        ],
        ids.flatten(),
    )


def encode(
    documents: DataFrame, vocabulary: Vocabulary, max_broadcast_words: int = 1 << 19
) -> DataFrame:
    """Replace the ``text`` column of ``documents`` (doc_id, text) with token ``ids``, without special tokens.

    ``max_broadcast_words`` caps the number of broadcast words, each at most 24 bytes. It does not affect the result.

    Returns one row per input row, including duplicate rows and null or duplicate ids. Null or empty text yields no
    tokens, and long texts and words are never truncated. Invalid UTF-8 is replaced with U+FFFD. Other columns are
    preserved, except an existing ``ids`` column. Empty input gives an empty result.
    """
    limit_arrow_batch_size(documents)
    sc = documents.sparkSession.sparkContext
    pattern = vocabulary.pattern
    passthrough = struct("*").dropFields("text").alias("others")
    keyed_df = documents.drop("ids").select(
        row_key("doc_id", "text"), make_valid_utf8("text").alias("text"), passthrough
    )
    with ScratchDir(documents.sparkSession, "byte-pairs") as scratch:
        words = scratch.store(encode_distinct_words(keyed_df, vocabulary))
        is_frequent = _frequent_word_filter(words, max_broadcast_words)
        frequent_words = (
            words.filter(is_frequent)
            .toArrow()
            .sort_by([("uses", "descending"), ("word", "ascending")])
        )
        frequent = sc.broadcast(_FrequentWords(frequent_words["word"].combine_chunks()))
        frequent_ids = sc.broadcast(frequent_words["ids"].combine_chunks())

        find_rare = make_text_udf(
            partial(_rare_words, pattern=pattern, frequent=frequent), "ARRAY<BINARY>"
        )
        occurrences = (
            KeyedRows(keyed_df)
            .thinned(1)
            .select("key", posexplode(find_rare("text")).alias("position", "word"))
        )
        rare_words = words.filter(~is_frequent)
        occurrences = lookup_join(
            occurrences,
            rare_words,
            HotKeys.counted(rare_words, "word", "uses"),
            struct("key", "position"),
        )
        ordered_ids = sort_array(collect_set(struct("position", "ids")))["ids"]
        rare_ids_df = materialize(
            occurrences.groupBy("key").agg(ordered_ids.alias("rare_ids")),
            "rare-word-ids",
        )

    @arrow_udf("ARRAY<INT>")
    def assemble_ids(packed: pa.Array, rare_ids: pa.Array) -> pa.Array:
        parts = slices(pc.binary_length(packed).to_numpy())
        return pa.concat_arrays(
            [
                _assemble_token_ids(packed[part], rare_ids[part], frequent_ids.value)
                for part in parts
            ]
        )

    pack_indices = make_text_udf(
        partial(_pack_word_indices, pattern=pattern, frequent=frequent), "BINARY"
    )
    packed_df = keyed_df.select("key", "others", pack_indices("text").alias("layout"))
    return (
        KeyedRows(packed_df)
        .joined(rare_ids_df)
        .select("others.*", assemble_ids("layout", "rare_ids").alias("ids"))
    )


def decode(tokens: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's token ``ids`` into a binary ``decoded`` column, replacing any column of that name.

    The token lookup table has only one row per id, so it is broadcast to avoid a shuffle. A null array, or one with
    a null or out-of-vocabulary id, yields null; an empty array yields empty bytes. Rows are decoded independently.
    """
    limit_arrow_batch_size(tokens)
    lookup = tokens.sparkSession.sparkContext.broadcast(vocabulary.token_bytes())

    def decode_slice(ids: pa.Array) -> pa.Array:
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        token_bytes = lookup.value.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(lookup.value)))
        )
        per_row = to_list_array(
            lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy()), token_bytes
        )
        return pc.if_else(ids.is_valid(), pc.binary_join(per_row, b""), None)

    @arrow_udf("BINARY")
    def decode_ids(ids: pa.Array) -> pa.Array:
        parts = slices(ids.value_lengths().fill_null(0).to_numpy(), _ID_BATCH_SIZE)
        return pa.concat_arrays([decode_slice(ids[part]) for part in parts])

    return tokens.withColumn("decoded", decode_ids("ids"))
