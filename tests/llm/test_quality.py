from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import array

from loanstrata.llm.passages import N_FEATURES
from loanstrata.llm.quality_classifier import (
    ForwardPass,
    Weights,
    fit_quality_model,
    score_quality,
)
from loanstrata.llm.quality_rules import fit_label_model, apply_quality_rules
from tests.llm import brute_force
from tests.llm.corpora import documents, edge_case_rows, prose, text
from tests.support.compare import assert_rows_equal
from tests.support.folders import create_df

LABELS_SCHEMA = "doc_id BIGINT, label INT"


def junk(seed: int, n_words: int) -> list[str]:
    """Generate low-quality words using one of four corruptions, selected by the seed."""
    corrupt = [
        lambda w: f"{w}###",
        lambda w: f"{w.upper()}!!",
        lambda w: f"{w} |",
        lambda w: " ".join([w] * 6),
    ][seed % 4]
    return [corrupt(word) for word in prose(f"junk {seed}", n_words)]


def test_rule_metrics_match_brute_force_and_single_negative_vote_is_outweighed(spark):
    rows = [(doc_id, text(prose(doc_id, 80))) for doc_id in range(40)]
    rows += [(100 + i, text(junk(i, 60))) for i in range(8)]
    rows += [
        (200, text(prose("short", 17))),
        (201, "a b\n\n a b\na b\n \na b\r\n<&> a a a a a a"),
        *edge_case_rows(),
    ]
    results = apply_quality_rules(documents(spark, rows)).collect()

    assert_rows_equal(
        [row[:6] for row in results],
        [(doc_id, *brute_force.base_measures(body)) for doc_id, body in rows],
    )
    results_by_id = {row.doc_id: row for row in results}
    assert all(results_by_id[doc_id].good for doc_id in range(40))
    assert not any(
        results_by_id[doc_id].good for doc_id in [*range(100, 108), 9001, 9002]
    )
    assert -1 in results_by_id[200].votes and results_by_id[200].good


def test_expectation_maximization_recovers_accuracies_without_labels(spark):
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.75, 0.6])
    true_labels = np.where(rng.random((20_000, 1)) < 0.7, 1, -1)
    votes = np.where(
        rng.random((20_000, 4)) < accuracies, true_labels, -true_labels
    ) * (rng.random((20_000, 4)) < 0.8)
    votes_df = create_df(spark, votes.tolist(), "a INT, b INT, c INT, d INT").select(
        array(*"abcd").alias("votes")
    )
    model = fit_label_model(votes_df, 4)
    assert model.accuracies == pytest.approx(accuracies, abs=0.02)
    assert model.prior == pytest.approx(0.7, abs=0.02)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    weights = Weights(
        *(rng.standard_normal(layer.shape) / 3 for layer in Weights.initial(rng))
    )
    features = rng.standard_normal((7, N_FEATURES))
    bags = np.array([0, 1, 4, 7])
    labels = np.array([1, 0, 1])

    def compute_loss() -> float:
        scores = ForwardPass(weights, features, bags).scores
        return -np.log(np.where(labels == 1, scores, 1 - scores)).mean()

    for layer, gradient in zip(
        weights, ForwardPass(weights, features, bags).gradients(labels)
    ):
        baseline_loss = compute_loss()
        perturbation = 1e-7 * rng.standard_normal(layer.shape)
        layer += perturbation
        assert compute_loss() - baseline_loss == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_attention_identifies_corrupted_passage_in_held_out_documents(spark):
    def make_body(doc_id: int) -> str:
        passages = [prose((doc_id, passage_index), 64) for passage_index in range(6)]
        if doc_id % 2:
            passages[doc_id % 5] = junk(doc_id // 2 % 2, 64)
        return text(*passages)

    docs_df = documents(
        spark, [(doc_id, make_body(doc_id)) for doc_id in range(160)] + edge_case_rows()
    )
    labels = [(doc_id, 1 - doc_id % 2) for doc_id in range(120)] + [
        (None, 1),
        (9001, None),
        (9005, 0),
        (9005, 1),
    ]
    scored = score_quality(
        docs_df, fit_quality_model(docs_df, create_df(spark, labels, LABELS_SCHEMA))
    ).collect()

    assert len(scored) == docs_df.count()
    assert all(
        0 <= row.score <= 1 and sum(row.attention) == pytest.approx(1, abs=1e-3)
        for row in scored
    )
    held_out = [row for row in scored if row.doc_id in range(120, 160)]
    assert all((row.score >= 0.5) == (row.doc_id % 2 == 0) for row in held_out)
    assert all(
        np.argmax(row.attention) == row.doc_id % 5 for row in held_out if row.doc_id % 2
    )
    assert {
        row.doc_id: len(row.attention) for row in scored if row.doc_id in (9001, 9007)
    } == {9001: 1, 9007: 5157}


def test_scores_default_to_one_half_with_no_labels_or_insufficient_passage_budget(
    spark,
):
    docs_df = documents(spark, [(1, text(prose(1, 200))), (2, None)])
    labels_df = create_df(spark, [(1, 1)], LABELS_SCHEMA)
    for model in fit_quality_model(docs_df, labels_df.limit(0)), fit_quality_model(
        docs_df, labels_df, max_passages=3
    ):
        assert [row.score for row in score_quality(docs_df, model).collect()] == [
            0.5,
            0.5,
        ]


def test_empty_input_returns_no_rows(spark):
    empty_df = documents(spark, [])
    assert apply_quality_rules(empty_df).collect() == []
    assert (
        score_quality(
            empty_df, fit_quality_model(empty_df, create_df(spark, [], LABELS_SCHEMA))
        ).collect()
        == []
    )
