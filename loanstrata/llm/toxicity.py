"""Toxicity scoring for text, after deobfuscating leetspeak, spacing and repeated characters.

The classifier learns a lexicon of words and stems that indicate toxic documents. Logistic regression maps their
weighted occurrence count and the text length to a probability.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    count_if,
    desc,
    length,
    log,
    log1p,
    make_valid_utf8,
    when,
)

from loanstrata.llm.arrays import (
    to_list_array,
    flatten_lists,
    lengths_to_offsets,
    sigmoid,
)
from loanstrata.llm.batches import (
    limit_arrow_batch_size,
    slice_batches,
    make_text_udf,
    text_slices,
)
from loanstrata.llm.character_model import fit_character_model
from loanstrata.llm.deobfuscation import Deobfuscator
from loanstrata.llm.labelled import training_sample
from loanstrata.llm.scratch import ScratchDir
from loanstrata.llm.words import (
    TokenizedTexts,
    byte_set,
    to_bytes_and_offsets,
    to_binary_array,
)

STEM_LENGTHS = (4, 5, 6, 7, 8)

_PUNCTUATION_AS_SPACE = np.where(
    byte_set(string.punctuation.encode()), 32, np.arange(256)
).astype(np.uint8)
# Non-ASCII punctuation, such as quotation marks and dashes.
_OTHER_PUNCTUATION = "¡¿«»‘’‚“”„–—…"
# Cap on a term's frequency within one text. The "votes" columns sum these capped frequencies.
_MAX_VOTES = 2
# A term must occur in three toxic texts, with a log-likelihood ratio that about 1 in 1,000 terms reaches by chance.
_LEAST_TOXIC_TEXTS = 3
_LEAST_SURPRISE = math.log(1000)
# A toxic text's weight is scaled by this for each selected term in it, to penalize words that merely co-occur with abuse.
_DISCOUNT = 0.7
_RIDGE, _NEWTON_STEPS = 0.1, 50


class _Terms:
    """The terms in a batch of texts: whole words, and their prefixes marked with a trailing dash."""

    def __init__(self, texts: pa.Array):
        data, offsets = to_bytes_and_offsets(texts)
        words = TokenizedTexts(to_binary_array(_PUNCTUATION_AS_SPACE[data], offsets))
        self.n_words = words.counts
        self.text_of = words.text_of
        self.codes = words.coded.indices.to_numpy()
        distinct_words = pc.utf8_trim(
            words.coded.dictionary.cast(pa.string()), _OTHER_PUNCTUATION
        )
        lengths = pc.utf8_length(distinct_words)
        self.kinds = [distinct_words]
        for stem_length in STEM_LENGTHS:
            eligible_words = pc.if_else(
                pc.greater_equal(lengths, stem_length), distinct_words, None
            )
            self.kinds.append(
                pc.binary_join_element_wise(
                    pc.utf8_slice_codeunits(eligible_words, 0, stem_length), "", "-"
                )
            )

    def uses(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and the term index of every occurrence of a term in ``vocabulary``."""
        term_lookup = np.stack(
            [
                pc.index_in(forms, vocabulary).fill_null(-1).to_numpy()
                for forms in self.kinds
            ],
            axis=1,
        )
        word_idx = np.flatnonzero((term_lookup >= 0).any(axis=1)[self.codes])
        term_ids = term_lookup[self.codes[word_idx]]
        return (
            np.repeat(self.text_of[word_idx], (term_ids >= 0).sum(axis=1)),
            term_ids[term_ids >= 0],
        )


def _extract_features(texts: pa.Array, lexicon: dict[str, float]) -> np.ndarray:
    """Return three features per text: an intercept, the log weighted lexicon count and the log length."""
    terms = _Terms(texts)
    text_idx, term_ids = terms.uses(pa.array(list(lexicon), pa.string()))
    weighted_counts = np.bincount(
        text_idx, np.array(list(lexicon.values()))[term_ids], len(texts)
    )
    return np.column_stack(
        [np.ones(len(texts)), np.log1p(weighted_counts), np.log1p(terms.n_words / 200)]
    )


def restored(text_col: Column | str, costs: np.ndarray) -> Column:
    """Lowercase and deobfuscate a text column using a character model. Nulls become empty strings."""

    @arrow_udf("STRING")
    def deobfuscate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        deobfuscator = Deobfuscator(costs)
        for texts in batches:
            yield pa.concat_arrays(list(_deobfuscate_slices(texts, deobfuscator)))

    return deobfuscate(make_valid_utf8(text_col))


def _deobfuscate_slices(
    texts: pa.Array, deobfuscator: Deobfuscator
) -> Iterator[pa.Array]:
    for chunk in text_slices(texts):
        yield pa.array(
            [deobfuscator.restore(text or "") for text in texts[chunk].to_pylist()],
            pa.string(),
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier: character model ``costs``, term weights and logistic regression coefficients."""

    costs: np.ndarray
    lexicon: dict[str, float]
    coefficients: np.ndarray

    def score(self, text_col: Column | str) -> Column:
        """Return the probability that a text is toxic after deobfuscation."""

        @arrow_udf("DOUBLE")
        def deobfuscate_and_score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            deobfuscator = Deobfuscator(self.costs)
            for texts in batches:
                features = [
                    _extract_features(chunk, self.lexicon)
                    for chunk in _deobfuscate_slices(texts, deobfuscator)
                ]
                yield pa.array(sigmoid(np.concatenate(features) @ self.coefficients))

        return deobfuscate_and_score(make_valid_utf8(text_col))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute per-batch term statistics: toxic document frequency, and capped and raw term frequencies by label."""
    for batch in slice_batches(batches):
        terms = _Terms(batch["text"])
        labels = batch["label"].to_numpy()
        for forms in terms.kinds:
            encoded = forms.dictionary_encode()
            term_ids = (
                encoded.indices.fill_null(-1).to_numpy().astype(np.int64)[terms.codes]
            )
            pair_keys, freqs = np.unique(
                term_ids[term_ids >= 0] * len(batch) + terms.text_of[term_ids >= 0],
                return_counts=True,
            )
            term_ids, is_toxic, capped_freqs = (
                pair_keys // len(batch),
                labels[pair_keys % len(batch)],
                np.minimum(freqs, _MAX_VOTES),
            )
            counts = {
                "toxic_texts": is_toxic,
                "votes": capped_freqs,
                "toxic_votes": capped_freqs * is_toxic,
            }
            counts |= {
                "clean_uses": freqs * (1 - is_toxic),
                "toxic_uses": freqs * is_toxic,
            }
            sums = {
                name: np.bincount(term_ids, values).astype(np.int64)
                for name, values in counts.items()
            }
            yield pa.record_batch({"term": encoded.dictionary, **sums})


def _candidate_terms(sample: DataFrame, max_terms: int) -> pa.Table:
    """Return the top terms associated with toxic texts by log-likelihood ratio, each with a per-occurrence ``weight``."""
    is_toxic = col("label") == 1
    text_length = length("text")
    totals = sample.agg(
        count("*"),
        count_if(is_toxic),
        F.sum(when(is_toxic, text_length)),
        F.sum(text_length),
    ).first()
    n_texts, n_toxic, toxic_chars, total_chars = (total or 0 for total in totals)
    prior = (n_toxic + 0.5) / (n_texts + 1)
    size_ratio = (total_chars - toxic_chars + 1) / (toxic_chars + 1)

    count_cols = ("toxic_texts", "votes", "toxic_votes", "clean_uses", "toxic_uses")
    counts = sample.mapInArrow(
        _count_terms,
        ", ".join(["term STRING", *[f"{name} BIGINT" for name in count_cols]]),
    )
    counts = counts.groupBy("term").agg(
        *[F.sum(name).alias(name) for name in count_cols]
    )
    total_freq = col("votes")
    toxic_freq = col("toxic_votes")
    toxic_rate = (toxic_freq + 0.5) / (total_freq + 1)
    llr = toxic_freq * log(toxic_rate / prior) + (total_freq - toxic_freq) * log(
        (1 - toxic_rate) / (1 - prior)
    )
    freq_ratio = col("toxic_uses") / (col("clean_uses") + 0.5) * size_ratio
    candidates = counts.filter(
        (col("toxic_texts") >= _LEAST_TOXIC_TEXTS)
        & (toxic_rate > prior + (1 - prior) / 3)
    )
    candidates = candidates.select(
        "term", llr.alias("surprise"), log1p(freq_ratio / 10).alias("weight")
    )
    return candidates.orderBy(desc("surprise"), "term").limit(max_terms).toArrow()


def _choose_lexicon(sample: DataFrame, candidates: pa.Table) -> dict[str, float]:
    """Greedily select terms by log-likelihood ratio, discounting covered texts. No selected term subsumes another."""
    vocabulary = candidates["term"].combine_chunks()

    def extract_term_ids(texts: pa.Array) -> pa.Array:
        text_idx, term_ids = np.unique(np.stack(_Terms(texts).uses(vocabulary)), axis=1)
        return to_list_array(
            lengths_to_offsets(np.bincount(text_idx, minlength=len(texts))),
            term_ids.astype(np.int32),
        )

    terms_by_text = (
        sample.filter(col("label") == 1)
        .select(make_text_udf(extract_term_ids, "ARRAY<INT>")("text"))
        .toArrow()[0]
    )
    (text_idx, term_ids), terms = flatten_lists(terms_by_text), vocabulary.to_pylist()
    llr_per_text = candidates["surprise"].to_numpy() / np.bincount(
        term_ids, minlength=len(terms)
    )
    lexicon = {}
    text_weights = np.ones(len(terms_by_text))
    for _ in terms:
        gains = llr_per_text * np.bincount(term_ids, text_weights[text_idx], len(terms))
        if gains.max() < _LEAST_SURPRISE:
            break
        best = int(gains.round(9).argmax())
        lexicon[terms[best]] = candidates["weight"][best].as_py()
        text_weights[text_idx[term_ids == best]] *= _DISCOUNT
        llr_per_text[
            [
                _subsumes(terms[best], term) or _subsumes(term, terms[best])
                for term in terms
            ]
        ] = 0
    return lexicon


def _subsumes(term: str, other: str) -> bool:
    return other.startswith(term[:-1]) if term.endswith("-") else other == term


def _fit_logistic_regression(
    sample: DataFrame, lexicon: dict[str, float]
) -> np.ndarray:
    """Fit logistic regression by Newton's method, constrained so that text length can lower a score but never raise it."""

    def featurize(texts: pa.Array) -> pa.Array:
        return to_list_array(
            3 * np.arange(len(texts) + 1), _extract_features(texts, lexicon).ravel()
        )

    examples = sample.select(
        "draw",
        "label",
        make_text_udf(featurize, "ARRAY<DOUBLE>")("text").alias("evidence"),
    )
    examples = examples.toArrow().sort_by("draw")
    features = pc.list_flatten(examples["evidence"]).to_numpy().reshape(-1, 3)
    labels = examples["label"].to_numpy()

    def fit(inputs: np.ndarray) -> np.ndarray:
        coefficients = np.zeros(3)
        for _ in range(_NEWTON_STEPS):
            scores = sigmoid(inputs @ coefficients)
            hessian = inputs.T * (scores * (1 - scores)) @ inputs + _RIDGE * np.eye(3)
            step = np.linalg.solve(
                hessian, inputs.T @ (scores - labels) + _RIDGE * coefficients
            )
            coefficients -= step / max(1, np.abs(step).max())
        return coefficients

    coefficients = fit(features)
    return coefficients if coefficients[2] <= 0 else fit(features * [1, 1, 0])


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 20_000,
    max_terms: int = 2_000,
) -> ToxicityModel:
    """Fit a toxicity model on ``documents`` (doc_id, text) and ``labels`` (doc_id, label), where 1 means toxic.

    The character model is fitted on all documents. The classifier is trained on a sample of at most ``max_documents``
    labelled documents, deobfuscated as at scoring time, and selects from at most ``max_terms`` candidate terms.
    If there are no usable labels, the model scores every text 0.5.
    """
    limit_arrow_batch_size(documents)
    costs = fit_character_model(documents)
    sample = training_sample(documents, labels, max_documents)
    with ScratchDir(documents.sparkSession, "toxicity-sample") as scratch:
        sample = scratch.store(sample.withColumn("text", restored("text", costs)))
        lexicon = _choose_lexicon(sample, _candidate_terms(sample, max_terms))
        return ToxicityModel(costs, lexicon, _fit_logistic_regression(sample, lexicon))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add the deobfuscated text as ``restored`` and a toxicity ``score`` from 0 to 1 to ``documents`` (text).

    These overwrite input columns of the same names, and all other columns are preserved. Each row is scored
    independently, using only its full text. A null or empty text scores like a short, non-toxic one. Empty input
    produces empty output.
    """
    limit_arrow_batch_size(documents)
    return documents.withColumns(
        {"restored": restored("text", model.costs), "score": model.score("text")}
    )
