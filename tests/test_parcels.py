"""Tests that batched shuffles of large tables return the same rows as unbatched plans with far fewer shuffle records."""

from __future__ import annotations

import pytest
from loanstrata.operators.parcels import exclude_keys
from loanstrata.plans.silver import Silver
from loanstrata.tables import INSTALLMENTS
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.folders import create_data_folder, create_df
from tests.support.sessions import measured

N_INSTALLMENTS = 20_000
RAW_RECORDS = {
    "loan_applications": [(f"a{n}",) for n in range(1, 200)],
    "disbursements": [(f"d{n}", f"a{n}") for n in range(200)],
    "installments": [
        (f"i{n}", f"d{n // 100}", "1", "2026-01-01", "10")
        for n in range(N_INSTALLMENTS)
    ],
}


def test_installment_cleaning_and_validation_use_batched_shuffle(
    large_scale_spark, tmp_path
):
    silver = Silver.over(large_scale_spark, create_data_folder(tmp_path, **RAW_RECORDS))
    with measured(large_scale_spark) as metrics:
        reason_counts = collect_rows(
            silver.checked(INSTALLMENTS).groupBy("reason").count()
        )
    assert_rows_equal(
        reason_counts, [(None, N_INSTALLMENTS - 100), ("quarantined_parent", 100)]
    )
    assert metrics.rows_shuffled < N_INSTALLMENTS / 10


def test_exclude_keys_removes_all_matching_rows_including_hot_and_null_keys(
    large_scale_spark,
):
    df = large_scale_spark.range(30_000).selectExpr(
        "elt(int(id % 3 + 1), 'hot', null, string(id)) AS own", "id"
    )
    excluded_keys_df = create_df(
        large_scale_spark, [("hot",), (None,), ("2",), ("absent",)], "own STRING"
    )
    assert_rows_equal(
        exclude_keys(df, excluded_keys_df), [(str(n), n) for n in range(5, 30_000, 3)]
    )
