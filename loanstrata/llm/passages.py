"""Represent texts as bags of passages, each with a small vector of surface features."""

from __future__ import annotations

import string

import numpy as np
import pandas as pd
import pyarrow as pa

from loanstrata.llm.arrays import lengths_to_offsets
from loanstrata.llm.words import TokenizedTexts, byte_set

# Character classes. Unlisted bytes fall into an additional catch-all class.
_BYTE_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(0x80, 0x100)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" ",
    b"\n",
    b".",
    b",;:",
    b"!?",
    b"\"'()-",
    b"|/\\",
    b"#*$%&<>",
)
_CLASS_OF_BYTE = np.argmax(
    [*map(byte_set, _BYTE_CLASSES), np.ones(256, bool)], axis=0
).astype(np.int32)
_LENGTH_BOUNDS = np.array([1, 3, 5, 8, 12, 20])

# Byte-class and word-length histograms, three repetition ratios and two size features.
N_FEATURES = len(_BYTE_CLASSES) + 1 + len(_LENGTH_BOUNDS) + 1 + 3 + 2


def extract_passage_features(
    texts: pa.Array, passage_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split each text evenly into passages of at most ``passage_words`` words and compute their features.

    A text with no words yields one empty passage. Returns the feature matrix (one row per passage) and the bag
    offsets: each text's first row, followed by the total row count.
    """
    words = TokenizedTexts(texts)
    n_passages = np.maximum(-(-words.counts // passage_words), 1)
    bag_offsets = lengths_to_offsets(n_passages)
    text_idx = np.repeat(np.arange(len(texts)), n_passages)
    passage_idx = np.arange(bag_offsets[-1]) - bag_offsets[text_idx]
    first_word = (
        words.first[text_idx]
        + passage_idx * words.counts[text_idx] // n_passages[text_idx]
    )
    first_byte = np.where(
        passage_idx == 0,
        words.text_offsets[text_idx],
        np.append(words.starts, 0)[first_word],
    )
    n_words = np.diff(first_word, append=len(words))
    n_bytes = np.diff(first_byte, append=len(words.data))

    def compute_proportions(
        class_ids: np.ndarray, n_classes: int, sizes: np.ndarray
    ) -> np.ndarray:
        bins = (
            np.repeat(np.arange(0, len(sizes) * n_classes, n_classes), sizes)
            + class_ids
        )
        return (
            np.bincount(bins, minlength=len(sizes) * n_classes).reshape(-1, n_classes)
            / np.maximum(sizes, 1)[:, None]
        )

    passage_word_keys = words.hashes + np.repeat(
        np.arange(bag_offsets[-1], dtype=np.uint64), n_words
    )
    repetition_masks = (
        np.diff(passage_word_keys, prepend=np.uint64(0)) == 0,
        pd.Series(passage_word_keys).duplicated().to_numpy(),
        words.in_repeated_gram(4),
    )
    proportions = [
        compute_proportions(
            _CLASS_OF_BYTE[words.data], len(_BYTE_CLASSES) + 1, n_bytes
        ),
        compute_proportions(
            np.searchsorted(_LENGTH_BOUNDS, words.stops - words.starts),
            len(_LENGTH_BOUNDS) + 1,
            n_words,
        ),
        *[compute_proportions(mask, 2, n_words)[:, 1] for mask in repetition_masks],
    ]
    size_features = [
        np.log1p(n_words) / np.log1p(passage_words),
        1 / n_passages[text_idx],
    ]
    return (
        np.column_stack([*proportions, *size_features]).astype(np.float32),
        bag_offsets,
    )
