"""Quality classifier using attention-based multiple-instance learning (Ilse et al., 2018).

Labels exist only at the document level. The network encodes each passage, uses gated attention to learn which
passages determine the label, and scores the attention-weighted mean of the encodings.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, size, struct

from loanstrata.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    sigmoid,
)
from loanstrata.llm.batches import (
    to_struct_array,
    limit_arrow_batch_size,
    make_text_udf,
)
from loanstrata.llm.labelled import training_sample
from loanstrata.llm.passages import N_FEATURES, extract_passage_features
from loanstrata.llm.scratch import ScratchDir

_ENCODING_SIZE, _ATTENTION_SIZE = 24, 12
_STEPS, _BATCH_DOCUMENTS = 1500, 128
_LEARNING_RATE, _WEIGHT_DECAY = 0.01, 1e-3
# Lower bound on the standard deviation, so scaling does not over-amplify near-constant training features.
_MIN_FEATURE_SCALE = 0.02


class Weights(NamedTuple):
    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def initial(cls, rng: np.random.Generator) -> Weights:
        """Initialize the hidden layers randomly and the output layer to zero, so every input scores 0.5."""

        def init_layer(*shape: int) -> np.ndarray:
            return rng.standard_normal(shape) / np.sqrt(shape[0])

        return cls(
            init_layer(N_FEATURES, _ENCODING_SIZE),
            np.zeros(_ENCODING_SIZE),
            init_layer(_ENCODING_SIZE, _ATTENTION_SIZE),
            init_layer(_ENCODING_SIZE, _ATTENTION_SIZE),
            init_layer(_ATTENTION_SIZE),
            np.zeros(_ENCODING_SIZE),
            np.zeros(1),
        )


class ForwardPass:
    """Forward pass over bags of passages, where bag ``i`` spans rows ``bag_offsets[i]:bag_offsets[i + 1]``."""

    def __init__(self, weights: Weights, features: np.ndarray, bag_offsets: np.ndarray):
        self._weights, self._features = weights, features
        self._bag_of = np.repeat(np.arange(len(bag_offsets) - 1), np.diff(bag_offsets))
        self._encoded = np.tanh(features @ weights.encoder + weights.encoder_bias)
        self._content, self._gate = np.tanh(self._encoded @ weights.content), sigmoid(
            self._encoded @ weights.gate
        )
        attn_scores = (self._content * self._gate) @ weights.attention
        attn_scores = np.exp(
            attn_scores
            - np.maximum.reduceat(attn_scores, bag_offsets[:-1])[self._bag_of]
        )
        self.attention = (
            attn_scores / np.add.reduceat(attn_scores, bag_offsets[:-1])[self._bag_of]
        )
        self._pooled = np.add.reduceat(
            self._encoded * self.attention[:, None], bag_offsets[:-1]
        )
        self.scores = sigmoid(self._pooled @ weights.output + weights.output_bias)

    def gradients(self, labels: np.ndarray) -> Weights:
        """Return the gradient of the mean cross-entropy loss with respect to each weight."""
        weights = self._weights
        encoded = self._encoded
        content = self._content
        gate = self._gate
        d_logit = (self.scores - labels) / len(labels)
        d_passage_logit = d_logit[self._bag_of] * self.attention
        d_attn_scores = d_passage_logit * (
            (encoded - self._pooled[self._bag_of]) @ weights.output
        )
        d_gated = np.outer(d_attn_scores, weights.attention)
        d_content = d_gated * gate * (1 - content**2)
        d_gate = d_gated * content * gate * (1 - gate)
        d_encoded = (
            np.outer(d_passage_logit, weights.output)
            + d_content @ weights.content.T
            + d_gate @ weights.gate.T
        )
        d_encoder = d_encoded * (1 - encoded**2)
        return Weights(
            self._features.T @ d_encoder,
            d_encoder.sum(axis=0),
            encoded.T @ d_content,
            encoded.T @ d_gate,
            (content * gate).T @ d_attn_scores,
            self._pooled.T @ d_logit,
            d_logit.sum(keepdims=True),
        )


def _train(
    features: np.ndarray,
    bag_offsets: np.ndarray,
    labels: np.ndarray,
    rng: np.random.Generator,
) -> Weights:
    """Train with Adam on mini-batches of complete bags, decaying the learning rate linearly to zero."""
    weights = Weights.initial(rng)
    first_moments, second_moments = (
        [np.zeros_like(layer) for layer in weights] for _ in range(2)
    )
    for step in range(1, _STEPS + 1):
        batch_idx = rng.choice(
            len(labels), min(_BATCH_DOCUMENTS, len(labels)), replace=False
        )
        sizes = bag_offsets[batch_idx + 1] - bag_offsets[batch_idx]
        forward = ForwardPass(
            weights,
            features[concat_ranges(bag_offsets[batch_idx], sizes)],
            lengths_to_offsets(sizes),
        )
        step_size = (
            _LEARNING_RATE
            * (1 - step / _STEPS)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for layer, gradient, m, v in zip(
            weights, forward.gradients(labels[batch_idx]), first_moments, second_moments
        ):
            gradient = gradient + _WEIGHT_DECAY * layer
            m += 0.1 * (gradient - m)
            v += 0.001 * (gradient**2 - v)
            layer -= step_size * m / (np.sqrt(v) + 1e-8)
    return weights


@dataclass(frozen=True)
class QualityModel:
    """Trained weights plus the mean (``centre``) and scale (``spread``) used to standardize features."""

    weights: Weights
    centre: np.ndarray
    spread: np.ndarray
    passage_words: int

    def apply(self, texts: pa.Array) -> pa.Array:
        features, bag_offsets = extract_passage_features(texts, self.passage_words)
        forward = ForwardPass(
            self.weights, (features - self.centre) / self.spread, bag_offsets
        )
        return to_struct_array(
            score=forward.scores,
            attention=to_list_array(bag_offsets, forward.attention.astype(np.float32)),
        )


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    passage_words: int = 64,
    max_documents: int = 20_000,
    max_passages: int = 400_000,
    seed: int = 0,
) -> QualityModel:
    """Train a quality model on ``documents`` (doc_id, text) and ``labels`` (doc_id, label), where 1 means good.

    The training sample is capped at ``max_documents`` and ``max_passages``, without splitting documents. About
    100 bytes per passage are collected to the driver. With no usable labels, the model scores every input 0.5.
    """

    def featurize(texts: pa.Array) -> pa.Array:
        features, bag_offsets = extract_passage_features(texts, passage_words)
        return to_list_array(bag_offsets * N_FEATURES, features.ravel())

    limit_arrow_batch_size(documents)
    sample = training_sample(documents, labels, max_documents)
    with ScratchDir(documents.sparkSession, "quality-sample") as scratch:
        featurized = sample.select(
            "draw",
            "label",
            make_text_udf(featurize, "ARRAY<FLOAT>")("text").alias("features"),
        )
        featurized = scratch.store(featurized)
        sizes = (
            featurized.select("draw", size("features").alias("size"))
            .toArrow()
            .sort_by("draw")
        )
        n_within_limit = int(
            np.searchsorted(
                np.cumsum(sizes["size"].to_numpy()),
                max_passages * N_FEATURES,
                side="right",
            )
        )
        if n_within_limit < len(sizes):
            featurized = featurized.filter(
                col("draw") < sizes["draw"][n_within_limit].as_py()
            )
        examples = featurized.toArrow().sort_by("draw")

    rng = np.random.default_rng(seed)
    if not len(examples):
        return QualityModel(
            Weights.initial(rng),
            np.zeros(N_FEATURES),
            np.ones(N_FEATURES),
            passage_words,
        )
    features = pc.list_flatten(examples["features"]).to_numpy().reshape(-1, N_FEATURES)
    bag_offsets = lengths_to_offsets(
        pc.list_value_length(examples["features"]).to_numpy() // N_FEATURES
    )
    mean = features.mean(axis=0)
    scale = np.maximum(features.std(axis=0), _MIN_FEATURE_SCALE)
    weights = _train(
        (features - mean) / scale, bag_offsets, examples["label"].to_numpy(), rng
    )
    return QualityModel(weights, mean, scale, passage_words)


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add a quality ``score`` in [0, 1] and per-passage ``attention`` weights to ``documents`` (text).

    Input columns of the same name are overwritten, and all others are preserved. Each row is scored independently,
    using every passage of its text and nothing else. Null or empty text is scored as one empty passage, and
    empty input returns an empty result.
    """
    limit_arrow_batch_size(documents)
    score_udf = make_text_udf(model.apply, "score DOUBLE, attention ARRAY<FLOAT>")
    scored = documents.drop("score", "attention").select(
        struct("*").alias("row"), score_udf("text").alias("result")
    )
    return scored.select("row.*", "result.*")
