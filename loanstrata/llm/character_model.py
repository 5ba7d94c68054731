"""A character n-gram language model trained on the words of the corpus."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import make_valid_utf8

from loanstrata.llm.batches import slice_batches
from loanstrata.llm.words import TokenizedTexts

ORDER = 4
# Symbol 0 is the word boundary, 1 to 26 are a to z, and all other letters are hashed into the remaining symbols.
N_SYMBOLS = 32
N_CONTEXTS = N_SYMBOLS ** (ORDER - 1)
GAP = 0

_PUNCTUATION = ".,;:!?\"'()[]"


def symbol_of(character: str) -> int:
    if "a" <= character <= "z":
        return ord(character) - 96
    return 27 + ord(character) % 5 if character.isalpha() else GAP


def _count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count symbol n-grams in a partition, using only alphabetic words to keep obfuscated ones out of the model."""
    counts = np.zeros(N_CONTEXTS * N_SYMBOLS, np.int64)
    for batch in slice_batches(batches):
        words = TokenizedTexts(batch["text"]).coded
        normalized = pc.utf8_lower(
            pc.utf8_trim(words.dictionary.cast(pa.string()), _PUNCTUATION)
        )
        is_alpha = pc.utf8_is_alpha(normalized).to_numpy(zero_copy_only=False)
        normalized, word_counts = (
            normalized.filter(is_alpha),
            np.bincount(words.indices.to_numpy())[is_alpha],
        )
        padded = "".join(
            f"{' ' * (ORDER - 1)}{word} "
            for word in normalized.to_numpy(zero_copy_only=False)
        )
        code_points = np.frombuffer(padded.encode("utf-32-le"), np.int32)
        symbols = np.where(
            code_points == 32,
            GAP,
            np.where(code_points <= ord("z"), code_points - 96, 27 + code_points % 5),
        )
        ngrams = sum(np.roll(symbols, lag) * N_SYMBOLS**lag for lag in range(ORDER))
        in_word = ngrams % N_SYMBOLS**2 != 0
        np.add.at(
            counts,
            ngrams[in_word],
            np.repeat(word_counts, pc.utf8_length(normalized).to_numpy() + ORDER)[
                in_word
            ],
        )
    observed = np.flatnonzero(counts)
    yield pa.record_batch({"gram": observed, "uses": counts[observed]})


def fit_character_model(documents: DataFrame) -> np.ndarray:
    """Estimate each symbol's negative log probability, in nats, given each three-symbol context in the corpus.

    The table has ``N_CONTEXTS * N_SYMBOLS`` entries (4 MB) regardless of corpus size. Witten-Bell smoothing
    interpolates the orders down to a uniform distribution, which is also the result for an empty corpus.
    """
    texts = documents.select(make_valid_utf8("text").alias("text"))
    ngrams = (
        texts.mapInArrow(_count_ngrams, "gram BIGINT, uses BIGINT")
        .groupBy("gram")
        .agg(F.sum("uses").alias("uses"))
    )
    ngrams = ngrams.toArrow()
    counts = np.zeros(N_CONTEXTS * N_SYMBOLS)
    counts[ngrams["gram"].to_numpy()] = ngrams["uses"].to_numpy()
    counts = counts.reshape((N_SYMBOLS,) * ORDER)
    probabilities = np.full(N_SYMBOLS, 1 / N_SYMBOLS)
    for order in range(1, ORDER + 1):
        order_counts = counts.sum(axis=tuple(range(ORDER - order)))
        n_distinct = np.maximum((order_counts > 0).sum(axis=-1, keepdims=True), 1)
        probabilities = (order_counts + n_distinct * probabilities) / (
            order_counts.sum(axis=-1, keepdims=True) + n_distinct
        )
    return -np.log(probabilities).astype(np.float32).ravel()
