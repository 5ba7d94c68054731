"""Tests for stateful jobs with incremental input and crash recovery. Results must match a single full run."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from loanstrata.catalog import find_jobs
from loanstrata.incremental.bronze_upsert import (
    incremental_bronze_load,
    read_bronze_tables,
    missed_update_audit,
)
from loanstrata.incremental.customer_versions import customer_history
from loanstrata.incremental.gold_refresh import incremental_gold_refresh
from loanstrata.incremental.silver_upkeep import IncrementalSilver, quarantine_release
from loanstrata.sources.raw import AGENCY_LINES
from loanstrata.sources.store import TableStore
from loanstrata.streaming.agency_stream import BROKEN_LINES, stream_file_ingest
from loanstrata.streaming.applications import (
    stream_application_bursts,
    stream_application_upsert,
    stream_feed_quality,
)
from loanstrata.tables import DISBURSEMENTS, EXTRACTS, INSTALLMENTS
from tests.support.compare import Result, assert_rows_equal
from tests.support.folders import add_file, create_data_folder, read_records
from tests.support.sessions import measured, prefetch_results

STATEFUL_JOBS = {
    name: job
    for name, job in find_jobs().items()
    if name.startswith(("incremental_", "stream_"))
    or name in ("customer_history", "quarantine_release")
}

# Feeds that a job reads as static lookup tables rather than streams. They are fully loaded before the first run.
LOOKUP_FEEDS = {
    "stream_installment_quarantine": ("application_updates", "disbursement_updates")
}


class SimulatedCrash(Exception):
    """Raised to simulate a crash of the Spark application."""


@pytest.fixture(scope="module")
def planned_stops():
    """Yield a mapping from output directories whose next batch should crash to whether that batch commits first."""
    planned_crashes = {}
    original_commit = TableStore.commit

    def commit_with_fault_injection(store, **progress):
        commit_flags = [
            should_commit
            for output_dir, should_commit in dict(planned_crashes).items()
            if progress and store.folder.startswith(output_dir)
        ]
        if all(commit_flags):
            original_commit(store, **progress)
        if commit_flags:
            raise SimulatedCrash("stopped by the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(TableStore, "commit", commit_with_fault_injection)
        yield planned_crashes


def split_into_deliveries(data_dir: str, in_batch_order: bool) -> list[dict[str, list]]:
    """Split the change feeds and agency lines into three deliveries.

    Feed rows are assigned by batch number if `in_batch_order` is set, otherwise at random.
    Agency files are always assigned at random and are never split.
    """
    rng = random.Random(2)
    deliveries = [defaultdict(list) for _ in range(3)]
    for spec in EXTRACTS:
        rows = read_records(data_dir, spec.feed)
        delivery_by_batch = dict(
            zip(sorted({row["batch_no"] for row in rows}), deliveries, strict=True)
        )
        for row in rows:
            (
                delivery_by_batch[row["batch_no"]]
                if in_batch_order
                else rng.choice(deliveries)
            )[spec.feed].append(row)
    delivery_by_file = defaultdict(lambda: rng.choice(deliveries))
    for row in read_records(data_dir, AGENCY_LINES):
        delivery_by_file[row["file_name"]][AGENCY_LINES].append(row)
    return deliveries


@pytest.fixture(scope="module")
def resumed(request, large_scale_spark, hostile_dir, planned_stops, tmp_path_factory):
    extracts = {spec.name: read_records(hostile_dir, spec.name) for spec in EXTRACTS}
    splits = {
        in_batch_order: split_into_deliveries(hostile_dir, in_batch_order)
        for in_batch_order in (True, False)
    }
    root = tmp_path_factory.mktemp("resumed")

    def run_with_restarts(name: str) -> list[Result]:
        static_tables = extracts | {
            table: read_records(hostile_dir, table)
            for table in LOOKUP_FEEDS.get(name, ())
        }
        data_dir = create_data_folder(root / name, **static_tables)
        output_dir = f"{root}/{name}/state"

        def deliver_and_run(delivery: dict[str, list]) -> Result:
            for table in delivery.keys() - static_tables.keys():
                add_file(data_dir, table, delivery[table])
            return Result.of(
                STATEFUL_JOBS[name](large_scale_spark, data_dir, output_dir)
            )

        first, second, third = splits[not name.startswith("stream_")]
        for delivery, should_commit in [(first, True), (second, False)]:
            planned_stops[output_dir] = should_commit
            with pytest.raises(
                (SimulatedCrash, StreamingQueryException), match="stopped by the test"
            ):
                deliver_and_run(delivery)
            del planned_stops[output_dir]
        return [deliver_and_run(third), deliver_and_run({})]

    yield from prefetch_results(request, run_with_restarts)


def february(day: int) -> datetime:
    return datetime(2026, 2, day)


def make_change(day: int, batch_no: int = 1, **after_image: str) -> dict[str, object]:
    """Build a change record for the given day of February 2026, using the day as its update ID."""
    return {
        "update_id": day,
        "batch_no": batch_no,
        "updated_at": february(day),
        **after_image,
    }


def test_watermark_load_skips_late_row_and_audit_reports_it(spark, tmp_path):
    feed = [
        make_change(5, batch_no=1, customer_id="c1", segment="ELITE"),
        make_change(4, batch_no=2, customer_id="late", segment="BASIC"),
        make_change(9, batch_no=2, customer_id="c2", segment="BASIC"),
    ]
    data_dir = create_data_folder(
        tmp_path,
        customers=[{"customer_id": "c1", "segment": "BASIC"}],
        customer_updates=feed,
    )

    assert_rows_equal(
        incremental_bronze_load(spark, data_dir, f"{tmp_path}/state"),
        [
            ("customers", 1, 1, 0, 0, 1, 1, february(5)),
            ("customers", 2, 1, 1, 1, 0, 2, february(9)),
        ],
    )
    customers_df = read_bronze_tables(spark, f"{tmp_path}/state")["customers"]
    assert_rows_equal(
        customers_df,
        [("c1", None, None, None, "ELITE"), ("c2", None, None, None, "BASIC")],
    )
    assert_rows_equal(
        missed_update_audit(spark, data_dir),
        [("customer_updates", 4, 2, "late", 24 * 3600, True)],
    )


def test_watermark_load_rejects_rows_added_to_applied_batch_and_hides_partial_loads(
    spark, tmp_path
):
    data_dir = create_data_folder(
        tmp_path, customer_updates=[make_change(5, customer_id="c1")]
    )
    state_dir = f"{tmp_path}/state"
    incremental_bronze_load(spark, data_dir, state_dir)
    add_file(data_dir, "customer_updates", [make_change(6, customer_id="c2")])
    add_file(data_dir, "application_updates", [make_change(6, application_id="a1")])
    with pytest.raises(ValueError, match="batch 1 has changed"):
        incremental_bronze_load(spark, data_dir, state_dir)
    assert [df.count() for df in read_bronze_tables(spark, state_dir).values()] == [
        1,
        0,
        0,
        0,
    ]


def test_batch_arriving_one_feed_at_a_time_matches_full_refresh(spark, tmp_path):
    installment = {
        "installment_id": "i1",
        "disbursement_id": "d1",
        "due_date": "2026-01-01",
    }
    data_dir = create_data_folder(
        tmp_path,
        loan_applications=[{"application_id": "a1", "product": "OLD"}],
        disbursements=[("d1", "a1")],
        installments=[installment],
        application_updates=[make_change(1, application_id="a1", product="NEW")],
    )

    def refresh_delinquency_by_product():
        metrics_df = incremental_gold_refresh(spark, data_dir, f"{tmp_path}/state")
        by_product_df = metrics_df.filter(
            "metric = 'delinquency_rate' AND segment_type = 'product'"
        )
        return by_product_df.select("batch_no", "segment_value", "metric_value")

    assert_rows_equal(refresh_delinquency_by_product(), [(1, "NEW", 1.0)])
    add_file(
        data_dir,
        "installment_updates",
        [
            make_change(2, **installment, paid_at="2026-01-10"),
            make_change(9, batch_no=2, **installment),
        ],
    )
    assert_rows_equal(
        refresh_delinquency_by_product(), [(1, "NEW", 0.0), (2, "NEW", 1.0)]
    )
    add_file(data_dir, "application_updates", [make_change(3, application_id="a2")])
    with pytest.raises(ValueError, match="batch 1 has changed"):
        refresh_delinquency_by_product()


@pytest.mark.parametrize(
    "name",
    ["incremental_gold_refresh", "incremental_bronze_load", "stream_loan_arrears"],
)
def test_batch_without_broadcast_does_not_shuffle_stored_tables(
    large_scale_spark, tmp_path, name
):
    n_loans = 20_000
    data_dir = create_data_folder(
        tmp_path,
        loan_applications=[(f"a{n}",) for n in range(n_loans)],
        disbursements=[(f"d{n}", f"a{n}") for n in range(n_loans)],
        installments=[
            (f"i{n}", f"d{n // 3}", "1", "2026-01-01") for n in range(3 * n_loans)
        ],
    )
    for n in (1, 2):
        add_file(
            data_dir,
            "application_updates",
            [make_change(n, n, application_id=f"a{n}", status="APPROVED")],
        )
        add_file(
            data_dir,
            "disbursement_updates",
            [make_change(n, n, disbursement_id=f"d{n}", application_id="mistyped")],
        )
        add_file(
            data_dir,
            "installment_updates",
            [make_change(n, n, installment_id=f"i{n}", disbursement_id="d0")],
        )
        with measured(large_scale_spark) as metrics:
            STATEFUL_JOBS[name](large_scale_spark, data_dir, f"{tmp_path}/state")
    assert metrics.rows_shuffled < n_loans / 4


def test_late_province_change_turns_later_noop_update_into_new_version(spark, tmp_path):
    feed = [
        make_change(9, 1, customer_id="c", province="North"),
        make_change(4, 2, customer_id="c", province="South"),
    ]
    data_dir = create_data_folder(
        tmp_path,
        customers=[{"customer_id": "c", "province": "North"}],
        customer_updates=feed,
    )
    assert_rows_equal(
        customer_history(spark, data_dir).select(
            "version_no", "province", "valid_from", "valid_to"
        ),
        [
            (1, "North", None, february(4)),
            (2, "South", february(4), february(9)),
            (3, "North", february(9), None),
        ],
    )


def test_late_application_merges_two_bursts(spark, tmp_path):
    def ingest_and_get_bursts(*days: int):
        applications = [
            make_change(
                day, application_id=f"a{day}", customer_id="c", status="PENDING"
            )
            for day in days
        ]
        add_file(tmp_path, "application_updates", applications)
        return stream_application_bursts(
            spark, str(tmp_path), f"{tmp_path}/state"
        ).drop("customer_id")

    assert_rows_equal(
        ingest_and_get_bursts(1, 4, 10, 11),
        [(february(1), february(4), 2), (february(10), february(11), 2)],
    )
    assert_rows_equal(ingest_and_get_bursts(7), [(february(1), february(11), 5)])


def test_quarantine_release_moves_rows_into_and_out_of_quarantine(spark, tmp_path):
    data_dir = create_data_folder(
        tmp_path,
        loan_applications=[("a1",)],
        disbursements=[("sound", "a1"), ("waiting", "a2"), ("hopeless", None)],
        installments=[("i1", "sound"), ("i2", "waiting"), ("i3", "hopeless")],
        application_updates=[make_change(1, application_id="a2")],
        disbursement_updates=[
            make_change(1, disbursement_id="sound", application_id="mistyped")
        ],
    )
    quarantine_release(spark, data_dir, f"{tmp_path}/state")

    silver = IncrementalSilver(TableStore(spark, f"{tmp_path}/state"))
    for spec in (DISBURSEMENTS, INSTALLMENTS):
        clean_df, quarantined_df = silver.split(spec)
        assert_rows_equal(clean_df.select("disbursement_id"), [("waiting",)])
        assert_rows_equal(
            quarantined_df.select("disbursement_id"), [("sound",), ("hopeless",)]
        )


def test_loan_quarantine_cascades_to_reassigned_and_null_id_installments(
    large_scale_spark, tmp_path
):
    data_dir = create_data_folder(
        tmp_path,
        loan_applications=[("a1",)],
        disbursements=[("sound", "a1"), ("breaking", "a1")],
        installments=[("joins", "sound"), ("leaves", "breaking"), (None, "breaking")],
    )
    loan_by_installment = {"joins": "breaking", "leaves": "sound", "new": "breaking"}
    feed = [
        make_change(1, installment_id=key, disbursement_id=loan_id)
        for key, loan_id in loan_by_installment.items()
    ]
    add_file(data_dir, "installment_updates", feed)
    quarantine_release(large_scale_spark, data_dir, f"{tmp_path}/state")
    add_file(
        data_dir,
        "disbursement_updates",
        [make_change(2, 2, disbursement_id="breaking", application_id="mistyped")],
    )
    quarantine_release(large_scale_spark, data_dir, f"{tmp_path}/state")

    clean_df, quarantined_df = IncrementalSilver(
        TableStore(large_scale_spark, f"{tmp_path}/state")
    ).split(INSTALLMENTS)
    assert_rows_equal(clean_df.select("installment_id"), [("leaves",)])
    assert_rows_equal(
        quarantined_df.select("installment_id"), [("joins",), ("new",), (None,)]
    )


def test_backlog_is_split_into_micro_batches_and_state_dir_rejects_other_jobs(
    spark, tmp_path
):
    for day in (3, 1, 2):
        add_file(
            tmp_path,
            "application_updates",
            [make_change(day, application_id="a", status=f"state {day}")],
        )
    current_df = stream_application_upsert(
        spark, str(tmp_path), f"{tmp_path}/state", files_per_batch=1
    )

    assert_rows_equal(current_df.select("status"), [("state 3",)])
    assert_rows_equal(
        TableStore(spark, f"{tmp_path}/state").journal("batch_id INT"),
        [(0,), (1,), (2,)],
    )
    with pytest.raises(ValueError, match="was built with job application_upsert"):
        stream_feed_quality(spark, str(tmp_path), f"{tmp_path}/state")


def test_malformed_agency_lines_are_quarantined_with_file_and_line_number(
    spark, tmp_path
):
    # The truncated line is synthetic.
    lines = [
        ("f.csv", 1, "status,application_id"),
        ("f.csv", 2, "PENDING,a1"),
        ("f.csv", 3, 'PENDING,"a'),
    ]
    add_file(tmp_path, AGENCY_LINES, lines)
    applications_df = stream_file_ingest(spark, str(tmp_path), f"{tmp_path}/state")

    assert_rows_equal(
        applications_df.select("application_id", "status"), [("a1", "PENDING")]
    )
    assert_rows_equal(
        TableStore(spark, f"{tmp_path}/state").read(BROKEN_LINES), lines[2:]
    )
