"""Tests comparing optimized operators with brute-force reference implementations."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col

from loanstrata.functions.discounting import annual_growth_factor
from loanstrata.operators.intervals import totals_per_day
from loanstrata.operators.sampling import stratified_sample
from loanstrata.operators.separation import compute_auc_ks
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.folders import create_df

RANGES_SCHEMA = "kind STRING, first DATE, last DATE, amount DOUBLE"


def test_daily_totals_match_exploded_date_ranges(spark):
    rng = random.Random(3)
    ranges = [("a", None, date(1970, 1, 1), 1.0)]
    expected = Counter()
    for _ in range(200):
        kind, amount, days = (
            rng.choice(["a", None]),
            float(rng.randrange(100)),
            rng.randrange(-2, 400),
        )
        start_date = date(1969, 1, 1) + timedelta(days=rng.randrange(700))
        ranges.append((kind, start_date, start_date + timedelta(days=days - 1), amount))
        for offset in range(days):
            expected[kind, start_date + timedelta(days=offset)] += amount

    totals_df = totals_per_day(
        create_df(spark, ranges, RANGES_SCHEMA), ["kind"], "first", "last", ["amount"]
    )
    assert_rows_equal(totals_df, [(*key, amount) for key, amount in expected.items()])


def test_daily_totals_keep_precision_after_large_amount_expires(spark):
    monday = date(2025, 6, 2)
    tuesday = date(2025, 6, 3)
    ranges_df = create_df(
        spark,
        [("a", monday, monday, 1e300), ("a", monday, tuesday, 0.01)],
        RANGES_SCHEMA,
    )
    assert_rows_equal(
        totals_per_day(ranges_df, [], "first", "last", ["amount"]),
        [(monday, 1e300), (tuesday, 0.01)],
    )


def test_auc_and_ks_match_brute_force(spark):
    rng = random.Random(5)
    good = [rng.randrange(3, 20) for _ in range(90)]
    bad = [rng.randrange(15) for _ in range(40)]
    rows = (
        [("a", score, True) for score in good]
        + [("a", score, False) for score in bad]
        + [(None, 1, True)]
    )
    auc = sum((g > b) + (g == b) / 2 for g in good for b in bad) / (90 * 40)
    ks = max(
        abs(sum(g <= cutoff for g in good) / 90 - sum(b <= cutoff for b in bad) / 40)
        for cutoff in range(20)
    )

    scored_df = create_df(spark, rows, "kind STRING, score INT, is_good BOOLEAN")
    metrics_df = compute_auc_ks(scored_df, ["kind"], col("score"), col("is_good"))
    assert_rows_equal(metrics_df, [("a", 90, 40, auc, ks), (None, 1, 0, None, None)])


def test_stratified_sample_has_exact_sizes_and_is_uniform_and_deterministic(spark):
    sizes = {"large": 10_001, "exact": 50, "single": 1, None: 51}
    rows = [
        (stratum, f"{stratum}{i:05d}")
        for stratum, size in sizes.items()
        for i in range(size)
    ]

    def draw_sample(population, seed):
        population = create_df(spark, population, "stratum STRING, id STRING")
        return set(
            collect_rows(stratified_sample(population, ["stratum"], "id", 50, seed))
        )

    sample = draw_sample(rows, seed=1)
    assert Counter(stratum for stratum, *_ in sample) == {
        "large": 201,
        "exact": 1,
        "single": 1,
        None: 2,
    }
    assert all(size == sizes[stratum] for stratum, _, size, _ in sample)
    assert sum(weight for *_, weight in sample) == pytest.approx(len(rows))
    assert (
        0.4
        < sum(stratum == "large" and key < "large05000" for stratum, key, *_ in sample)
        / 201
        < 0.6
    )
    assert draw_sample(rows[::-1], seed=1) == sample
    assert len(draw_sample(rows, seed=2) & sample) < 20


def test_annual_growth_factor_recovers_factor_used_for_discounting(spark):
    rng, loans = random.Random(7), []
    for factor in (0.005, 0.011, 0.5, 1.0, 1.64, 99.0, 150.0):
        for n_payments in (1, 12, 2000):
            cash_flows = [
                (rng.randrange(1, 3000) / 365, 10 ** rng.uniform(-2, 9))
                for _ in range(n_payments)
            ]
            loans.append(
                (
                    factor,
                    cash_flows,
                    sum(amount / factor**years for years, amount in cash_flows),
                )
            )

    schema = "factor DOUBLE, flows ARRAY<STRUCT<years DOUBLE, amount DOUBLE>>, principal DOUBLE"
    growth_factor_col = annual_growth_factor(col("flows"), col("principal"))
    assert_rows_equal(
        spark.createDataFrame(loans, schema)
        .coalesce(1)
        .select("factor", growth_factor_col),
        [(factor, factor if 0.01 <= factor <= 100 else None) for factor, _, _ in loans],
    )
