"""Quality filtering with weak supervision.

Each rule is a labelling function that votes for or against a document, or abstains. Expectation-maximization (EM)
estimates each rule's accuracy from agreement between rules, without labels, and documents are filtered by posterior
probability. This stops a single noisy rule from rejecting a document that the other rules accept.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, expr, lit, when

from loanstrata.llm.batches import (
    to_struct_array,
    limit_arrow_batch_size,
    make_text_udf,
)
from loanstrata.llm.scratch import materialize
from loanstrata.llm.words import WORD, TokenizedTexts, byte_set

MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_letters",
    "n_capitals",
    "n_exclamations",
    "n_stutters",
    "n_plain_words",
)
# With three possible votes per rule, this caps the vote patterns collected to the driver at 531,441.
MAX_RULES = 12

_REPEAT_WINDOW = 5
_SYMBOL_BYTES = byte_set(b"#*$%&|<>")
_UPPERCASE_BYTES = byte_set(bytes(range(ord("A"), ord("Z") + 1)))
# Treat non-ASCII bytes as lowercase letters so non-Latin scripts are not flagged as noise.
_LOWERCASE_BYTES = byte_set(
    bytes([*range(ord("a"), ord("z") + 1), *range(0x80, 0x100)])
)
_CLOSING_PUNCTUATION_BYTES = byte_set(b".,;:?!)\"'")

# Prior on each rule's accuracy, expressed as a pseudo-count of documents and the accuracy on them.
_PRIOR_DOCUMENTS, _PRIOR_ACCURACY = 10, 0.8
_MOST_STEPS, _TOLERANCE = 500, 1e-9


class Rule(NamedTuple):
    """A rule defined by SQL predicates on the measures: votes -1 if ``against`` holds, else 1 if ``favour``, else 0."""

    name: str
    against: str = "false"
    favour: str = "false"

    @property
    def vote(self) -> Column:
        return when(expr(self.against), -1).when(expr(self.favour), 1).otherwise(0)


RULES = (
    Rule("length", against="n_words < 20"),
    Rule(
        "word_length", against="word_chars < 2.5 * n_words OR word_chars > 12 * n_words"
    ),
    Rule("symbols", against="n_symbols > 0.1 * n_words"),
    Rule("capitals", against="n_capitals > 0.4 * n_letters"),
    Rule("exclamations", against="n_exclamations > 0.2 * n_words"),
    Rule("stutter", against="n_stutters > 0.2 * n_words"),
    Rule("repeated_lines", against="n_dup_lines > 0.3 * n_lines"),
    Rule("repeated_phrases", against="n_repeat_words > 0.2 * n_words"),
    Rule("letters", against="n_letters <= 0.75 * word_chars"),
    Rule(
        "prose",
        against="n_plain_words <= 0.6 * n_words",
        favour="n_plain_words >= 0.8 * n_words AND n_words >= 15 AND n_repeat_words + n_stutters <= 0.2 * n_words",
    ),
    Rule(
        "varied_text",
        favour="n_words >= 30 AND n_letters - n_capitals >= 0.85 * word_chars AND n_symbols <= 0.02 * n_words "
        "AND n_repeat_words + n_stutters <= 0.2 * n_words",
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """The prior probability of a good document, and each rule's accuracy when it does not abstain."""

    prior: float
    accuracies: tuple[float, ...]

    def posterior(self, votes: Column) -> Column:
        """Return the posterior probability that a document is good, given its votes."""
        log_odds_terms = [
            votes[i] * float(_logit(accuracy))
            for i, accuracy in enumerate(self.accuracies)
        ]
        return 1 / (1 + exp(-sum(log_odds_terms, lit(float(_logit(self.prior))))))


def _logit(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability) - np.log1p(-probability)


def fit_label_model(votes_df: DataFrame, n_rules: int) -> LabelModel:
    """Fit the label model to the ``votes`` of all rows. EM needs only the count per vote pattern, computed in Spark."""
    if n_rules > MAX_RULES:
        raise ValueError(f"at most {MAX_RULES} rules can vote")
    patterns = votes_df.groupBy("votes").count().orderBy("votes").toArrow()
    votes = pc.list_flatten(patterns["votes"]).to_numpy().reshape(-1, n_rules)
    counts = patterns["count"].to_numpy()
    prior = 0.5
    accuracies = np.full(n_rules, _PRIOR_ACCURACY)
    for _ in range(_MOST_STEPS):
        n_good = counts / (1 + np.exp(-_logit(prior) - votes @ _logit(accuracies)))
        n_correct = (
            n_good @ (votes > 0)
            + (counts - n_good) @ (votes < 0)
            + _PRIOR_DOCUMENTS * _PRIOR_ACCURACY
        )
        # Floor accuracy at 0.5: a rule may be uninformative, but its vote is never inverted.
        new_accuracies = np.maximum(
            n_correct / (counts @ (votes != 0) + _PRIOR_DOCUMENTS), 0.5
        )
        prior = (n_good.sum() + 1) / (counts.sum() + 2)
        max_delta = np.abs(new_accuracies - accuracies).max()
        accuracies = new_accuracies
        if max_delta < _TOLERANCE:
            break
    return LabelModel(float(prior), tuple(accuracies.tolist()))


def _line_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Count the lines in each text that contain a word, and how many of those duplicate an earlier line."""
    lines = pc.split_pattern(texts.cast(pa.binary()).fill_null(b""), b"\n")
    has_word = pc.match_substring_regex(lines.flatten(), WORD)
    text_idx = pc.list_parent_indices(lines).filter(has_word).to_numpy()
    codes = lines.flatten().filter(has_word).dictionary_encode().indices.to_numpy()
    is_duplicate = pd.Series(text_idx * len(codes) + codes).duplicated().to_numpy()
    return np.bincount(text_idx, minlength=len(texts)), np.bincount(
        text_idx[is_duplicate], minlength=len(texts)
    )


def _compute_measures(texts: pa.Array) -> pa.Array:
    words = TokenizedTexts(texts)
    data, (n_lines, n_dup_lines) = words.data, _line_counts(texts)
    n_bytes = np.diff(words.text_offsets)
    n_continuations = words.count_bytes(data >> 6 == 2)
    last_letter_idx = (
        words.stops - 1 - _CLOSING_PUNCTUATION_BYTES[data[words.stops - 1]]
    )
    repeats_previous = np.zeros(len(words), bool)
    repeats_previous[1:] = (np.diff(words.hashes) == 0) & (np.diff(words.text_of) == 0)
    return to_struct_array(
        n_words=words.counts,
        word_chars=n_bytes - words.count_bytes(~words.in_word) - n_continuations,
        n_symbols=words.count_bytes(_SYMBOL_BYTES[data]),
        n_dup_lines=n_dup_lines,
        n_repeat_words=words.count_words(words.in_repeated_gram(_REPEAT_WINDOW)),
        n_lines=n_lines,
        n_letters=n_bytes
        - words.count_bytes((~_UPPERCASE_BYTES & ~_LOWERCASE_BYTES)[data])
        - n_continuations,
        n_capitals=words.count_bytes(_UPPERCASE_BYTES[data]),
        n_exclamations=words.count_bytes(data == ord("!")),
        n_stutters=words.count_words(repeats_previous),
        n_plain_words=words.count_words(_LOWERCASE_BYTES[data[last_letter_idx]]),
    )


def apply_quality_rules(
    documents: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Apply ``rules`` to ``documents`` (doc_id, text) and combine the votes with a label model fitted on all rows.

    Returns doc_id, the measures, votes (-1, 0 or 1 per rule), probability, and good (true when probability is
    at least ``min_probability``). The measures are:

    - n_words, word_chars (code points in words), and the n_letters and n_capitals (A-Z) among those;
    - n_symbols (the characters ``#*$%&|<>``) and n_exclamations;
    - n_lines (lines containing a word) and n_dup_lines (those that duplicate an earlier line);
    - n_repeat_words (words in a 5-gram repeated within the text) and n_stutters (words equal to the previous word);
    - n_plain_words (words ending in a lowercase letter, optionally followed by one punctuation mark).

    Produces one output row per input row, regardless of id, and rows are not deduplicated before fitting. All
    measures are 0 for null or empty text, and long texts are not truncated. Extra columns are ignored, and
    empty input returns an empty result.
    """
    limit_arrow_batch_size(documents)
    measures_udf = make_text_udf(
        _compute_measures, ", ".join(f"{name} BIGINT" for name in MEASURES)
    )
    measures_df = materialize(
        documents.select("doc_id", measures_udf("text").alias("of")).select(
            "doc_id", "of.*"
        ),
        "measures",
    )
    votes_df = measures_df.withColumn("votes", array(*[rule.vote for rule in rules]))
    scored = votes_df.withColumn(
        "probability", fit_label_model(votes_df, len(rules)).posterior(col("votes"))
    )
    return scored.withColumn("good", col("probability") >= min_probability)
