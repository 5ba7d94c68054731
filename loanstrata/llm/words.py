"""Vectorized word tokenization of text batches, without allocating a Python object per word."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from loanstrata.llm.arrays import (
    chain,
    coverage_mask,
    duplicate_mask,
    mix,
    lengths_to_offsets,
)

# Words are delimited by ASCII whitespace. WORD is the regex for Spark, and WHITE_SPACE lists the delimiter bytes.
WORD = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = b" \t\n\v\f\r"


def byte_set(members: bytes) -> np.ndarray:
    """Build a boolean lookup table that is true for the given byte values."""
    return np.isin(np.arange(256), list(members))


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a byte buffer and offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their ``len(texts) + 1`` offsets, treating nulls as empty."""
    texts = texts.cast(pa.binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


class TokenizedTexts:
    """The words in a batch of texts, indexed from 0 across the whole batch.

    ``data`` holds the texts at ``text_offsets``, each padded with one trailing space. Word ``i`` is
    ``data[starts[i]:stops[i]]``, and text ``t`` contains the words from ``first[t]`` to ``first[t + 1]``, exclusive.
    """

    def __init__(self, texts: pa.Array):
        padded = pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b"", b" "
        )
        self.data, self.text_offsets = to_bytes_and_offsets(padded)
        self.in_word = (self.data != 32) & (self.data - np.uint8(9) > 4)
        boundaries = np.flatnonzero(np.diff(self.in_word, prepend=False))
        self.starts = boundaries[0::2]
        self.stops = boundaries[1::2]
        self.first = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.first)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def text_of(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def coded(self) -> pa.DictionaryArray:
        """The words as a dictionary-encoded array."""
        return to_binary_array(
            self.data[self.in_word], lengths_to_offsets(self.stops - self.starts)
        ).dictionary_encode()

    @cached_property
    def hashes(self) -> np.ndarray:
        vocabulary = self.coded.dictionary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )
        return hashes[self.coded.indices.to_numpy()]

    def grams(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and 64-bit fingerprint of every n-gram of ``size`` words within a single text."""
        n_grams = max(len(self) - size + 1, 0)
        fingerprints = self.hashes[:n_grams]
        for offset in range(1, size):
            fingerprints = chain(fingerprints, self.hashes[offset : offset + n_grams])
        starts = np.flatnonzero(self.text_of[:n_grams] == self.text_of[size - 1 :])
        return starts, mix(fingerprints[starts])

    def in_repeated_gram(self, size: int) -> np.ndarray:
        """Return a mask of the words covered by an n-gram of ``size`` words that is duplicated within its text."""
        starts, fingerprints = self.grams(size)
        starts = starts[
            duplicate_mask(fingerprints + self.text_of[starts].astype(np.uint64))
        ]
        return coverage_mask(len(self), starts, starts + size)

    def count_words(self, mask: np.ndarray) -> np.ndarray:
        """Count the words selected by ``mask`` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.first))

    def count_bytes(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes of ``data`` selected by ``mask`` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.text_offsets))
