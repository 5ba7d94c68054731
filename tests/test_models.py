"""Tests that evaluate each model on held-out data against a simple baseline."""

from __future__ import annotations

import math
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import avg, least, lit

from loanstrata.models.anomalies import application_anomalies
from loanstrata.models.clusters import MEASURES, customer_clusters, fit_segmentation
from loanstrata.models.forecast import collections_forecast
from loanstrata.models.predictions import (
    approval_model,
    disbursement_delay_model,
    early_default_model,
    score_applications,
)
from loanstrata.models.scorecard import BINOMIAL, fit_scorecard
from loanstrata.tables import EXTRACTS
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.folders import create_data_folder, create_df, read_records

NEUTRAL_SCORE = 625


def auc(scores, labels) -> float:
    scores = np.array(scores)
    labels = np.array(labels)
    return np.mean(np.sign(scores[labels, None] - scores[None, ~labels]) + 1) / 2


def assert_same_predictions(actual_df, expected_rows) -> None:
    predictions = dict(collect_rows(actual_df))
    assert [predictions[key] for key, _, _ in expected_rows] == [
        prediction for _, _, prediction in expected_rows
    ]


def copy_with_edits(data_dir, output_dir, table, get_overrides) -> str:
    """Copy the four extracts to ``output_dir``, updating each row of ``table`` with ``get_overrides(row)``."""
    tables = {spec.name: read_records(data_dir, spec.name) for spec in EXTRACTS}
    return create_data_folder(
        output_dir,
        **tables | {table: [row | get_overrides(row) for row in tables[table]]},
    )


@pytest.fixture(scope="module")
def approvals(spark, sample_dir, tmp_path_factory):
    model_dir = str(tmp_path_factory.mktemp("approvals"))
    return model_dir, collect_rows(approval_model(spark, sample_dir, model_dir))


def test_saved_scorecard_reproduces_predictions(spark, sample_dir, approvals):
    model_dir, scored_rows = approvals
    assert_same_predictions(
        score_applications(spark, sample_dir, model_dir), scored_rows
    )


def test_held_out_labels_do_not_leak_into_predictions(
    spark, sample_dir, approvals, tmp_path
):
    probabilities = {key: probability for key, _, probability in approvals[1]}

    def reject_held_out(row):
        return {"status": "REJECTED"} if row["application_id"] in probabilities else {}

    rescored_df = approval_model(
        spark,
        copy_with_edits(sample_dir, tmp_path, "loan_applications", reject_held_out),
    )
    assert_rows_equal(rescored_df.drop("label"), probabilities.items())


def test_delay_model_is_no_worse_than_product_mean_baseline_with_300_products(
    spark, tmp_path
):
    products = np.arange(18_000) % 300
    is_training = np.arange(18_000) < 12_000
    delays = 2 + products % 23 + np.random.default_rng(0).integers(-2, 3, len(products))
    applications, disbursements = [], []
    for i, (product, delay) in enumerate(zip(products.tolist(), delays.tolist())):
        applied_at = date(2024 if is_training[i] else 2025, 3, 1)
        features = (
            f"P{product}",
            f"C{i % 7}",
            str(100 + i % 91),
            "12",
            str(400 + i % 311),
        )
        applications.append((f"a{i}", "c", str(applied_at), *features, "APPROVED"))
        disbursements.append(
            (f"d{i}", f"a{i}", str(applied_at + timedelta(days=delay)))
        )
    data_dir = create_data_folder(
        tmp_path, loan_applications=applications, disbursements=disbursements
    )
    scored_df = disbursement_delay_model(spark, data_dir)

    product_means = np.bincount(products[is_training], delays[is_training]) / 40
    mse = np.mean(
        [(actual - predicted) ** 2 for _, actual, predicted in collect_rows(scored_df)]
    )
    assert mse <= np.mean((delays - product_means[products])[~is_training] ** 2) + 1e-9


def test_anomaly_scores_use_per_product_means_at_high_cardinality(spark, tmp_path):
    def make_application(index: int) -> dict[str, str]:
        product = min(index // 60, 110)
        amount = (1000 + 100 * (index % 20)) * (8 if product == 110 else 1)
        return {
            "application_id": f"a{index}",
            "product": f"P{product}",
            "requested_amount": str(amount),
        }

    anomalies_df = application_anomalies(
        spark,
        create_data_folder(
            tmp_path, loan_applications=map(make_application, range(6659))
        ),
    )
    assert (
        anomalies_df.filter("product = 'P110'").agg(avg("anomaly_score")).first()[0]
        < 1.5
    )


def test_forecast_uses_payment_history_from_old_quarters(spark, tmp_path):
    data_dir = create_data_folder(
        tmp_path,
        loan_applications=[("a",)],
        disbursements=[("old", "a", "2021-09-15"), ("new", "a", "2025-09-15")],
        installments=[
            (f"i{n}", "old", "1", "2021-10-15", "100", "2021-10-15", "50")
            for n in range(95)
        ]
        + [("next", "new", "1", "2025-10-15", "1000")],
    )
    # The 95 historical installments have a 50% collection rate. Each of the two shrinkage steps
    # retains 1/20 of the gap between the scheduled amount and the amount implied by that rate.
    assert (
        collections_forecast(spark, data_dir)
        .orderBy("forecast_month")
        .first()
        .forecast_amount
        == 500 + 500 / 20**2
    )


@pytest.mark.parametrize(
    "labels",
    [[], [True] * 60, [True] * 30 + [False] * 30],
    ids=["none", "alike", "separable"],
)
def test_scorecard_fitted_on_degenerate_data_returns_valid_probabilities(spark, labels):
    schema = "size DOUBLE, kind STRING, label BOOLEAN"
    train_df = create_df(
        spark, [(float(label), str(label), label) for label in labels], schema
    )
    scorecard = fit_scorecard(train_df, "label", BINOMIAL, {"size": 2.0, "kind": 2.0})
    test_df = create_df(spark, [(None, None), (1e300, "new"), (-1e300, "True")], schema)
    assert all(
        0 < probability < 1
        for (probability,) in collect_rows(
            scorecard.score(test_df).select("prediction")
        )
    )


@pytest.mark.parametrize("distinct_points", [1, 3, 5])
def test_rare_points_get_separate_clusters_when_duplicates_dominate(
    spark, distinct_points
):
    value = least("id", lit(distinct_points - 1))
    customers_df = spark.range(0, 500, 1, 2).withColumns(
        {"customer_id": value, **dict.fromkeys(MEASURES, value)}
    )
    assignments_df = (
        fit_segmentation(customers_df, clusters=5, seed=0)
        .assign(customers_df)
        .distinct()
    )
    assert_rows_equal(assignments_df, [(i, i) for i in range(distinct_points)])
