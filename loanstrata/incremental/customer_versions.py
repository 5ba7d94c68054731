"""SCD Type 2 customer dimension: one version per period with the same province and segment.

A *state* is a customer's tracked attributes in one change record or in the extract. A state starts a
new version only if it differs from the previous state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnotnull, lit, struct, when

from loanstrata.operators.changes import (
    VERSION_SCHEMA,
    get_pending_batches,
    advance_progress,
    with_null_version,
)
from loanstrata.operators.cleaning import conform, enforce_primary_key
from loanstrata.operators.dedup import CHANGE_ORDER, latest_per_key
from loanstrata.operators.frames import union_all
from loanstrata.operators.timeline import Timeline
from loanstrata.sources.raw import RawTables
from loanstrata.sources.store import StoredTable, TableStore, open_store
from loanstrata.tables import APPLICATIONS, CUSTOMERS

TRACKED_COLUMNS = ("province", "segment")

# Unchanged states are also stored, with a null version_no: a late-arriving row with an earlier
# timestamp can turn one of them into the start of a new version.
HISTORY = StoredTable(
    "customer_history",
    f"customer_id STRING, province STRING, segment STRING, {VERSION_SCHEMA}, version_no INT, valid_to TIMESTAMP_NTZ",
    key=("customer_id", "updated_at"),
)
# All states of the customers in the current batch.
_AFFECTED_STATES = StoredTable("touched_states", f"{HISTORY.schema}, is_new BOOLEAN")


def _to_customer_states(df: DataFrame) -> DataFrame:
    return conform(df, CUSTOMERS).select("customer_id", *TRACKED_COLUMNS, *CHANGE_ORDER)


def _initial_states(customers: DataFrame) -> DataFrame:
    return _to_customer_states(
        with_null_version(enforce_primary_key(customers, CUSTOMERS))
    )


def _add_version_boundaries(timeline: Timeline, df: DataFrame) -> DataFrame:
    """Add the ``previous`` state, a new-version flag (``opens``), the prior version count and the next version's start.

    ``state`` holds the tracked columns; it is null for as-of lookup rows, which never start a version.
    """
    with_previous = timeline.scan(df, last_before={"previous": col("state")})
    return timeline.scan(
        with_previous.withColumn(
            "opens", expr("state IS NOT NULL AND NOT state <=> previous")
        ),
        sum_before={"versions_before": col("opens").cast("int")},
        first_after={"next_opening": when(col("opens"), col("updated_at"))},
    )


def merge_customer_changes(store: TableStore, changes: DataFrame) -> None:
    """Merge feed rows, including late arrivals, into the stored history. Only new or changed rows are written."""
    incoming = _to_customer_states(changes).withColumn("is_new", lit(True))
    existing = store.read(HISTORY, having=changes.select("customer_id"))
    states = store.replace(
        _AFFECTED_STATES,
        latest_per_key(union_all([existing, incoming]), "customer_id", "updated_at"),
    )
    timeline = Timeline(states, "customer_id", ["updated_at"])

    version_columns = {
        "version_no": expr("CASE WHEN opens THEN int(versions_before + 1) END"),
        "valid_to": expr("CASE WHEN opens THEN next_opening END"),
    }
    is_changed = isnotnull("is_new") | (
        struct(*version_columns.values()) != struct(*version_columns)
    )
    with_boundaries = _add_version_boundaries(
        timeline, states.withColumn("state", struct(*TRACKED_COLUMNS))
    )
    store.add(HISTORY, with_boundaries.filter(is_changed).withColumns(version_columns))


def read_customer_history(store: TableStore) -> DataFrame:
    """Read the stored versions. ``valid_from`` is null for the extract's version and ``valid_to`` is exclusive."""
    versions = store.read(HISTORY).filter("version_no IS NOT NULL")
    return versions.selectExpr(
        "customer_id",
        "version_no",
        *TRACKED_COLUMNS,
        "updated_at AS valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
    )


def customer_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply each pending batch to the stored customer history and return all versions.

    The history supports point-in-time reporting. A version is valid from ``valid_from`` (inclusive) to
    ``valid_to`` (exclusive), and a late-arriving change corrects the surrounding versions.
    """
    raw = RawTables(spark, data_dir)
    store = open_store(spark, output_dir, "customer_history")
    if store.is_new:
        initial_version_columns = {"version_no": lit(1), "valid_to": lit(None)}
        store.replace(
            HISTORY,
            _initial_states(raw[CUSTOMERS.name]).withColumns(initial_version_columns),
        )
        store.commit()
    for batch_no, row_count in get_pending_batches(
        raw[CUSTOMERS.feed], store.progress
    ).items():
        merge_customer_changes(
            store, raw[CUSTOMERS.feed].filter(col("batch_no") == batch_no)
        )
        store.commit(**advance_progress(store.progress, {batch_no: row_count}))
    return read_customer_history(store)


def application_customer_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each application change to its customer's province and segment.

    Changes and states are unioned and sorted by time per customer, with states first on ties. This avoids
    a range join that would compare each change with all of its customer's versions.
    """
    raw = RawTables(spark, data_dir)
    all_states = union_all(
        [_initial_states(raw[CUSTOMERS.name]), _to_customer_states(raw[CUSTOMERS.feed])]
    )
    states = latest_per_key(all_states, "customer_id", "updated_at").select(
        "customer_id", "updated_at", struct(*TRACKED_COLUMNS).alias("state")
    )
    changes = raw[APPLICATIONS.feed].select(
        "update_id", "application_id", "customer_id", "updated_at"
    )
    timeline = Timeline(
        union_all([raw[CUSTOMERS.feed], changes]), "customer_id", CHANGE_ORDER
    )
    return (
        _add_version_boundaries(timeline, union_all([states, changes.distinct()]))
        .filter("state IS NULL")
        .selectExpr(
            *changes.columns,
            "int(nullif(versions_before, 0)) AS version_no",
            "previous.*",
        )
    )
