"""Incrementally update the silver fact tables and their quarantine so that they match a full reload.

Unlike a watermark-based load, this never skips late-arriving rows: each stored row carries its version, and
the latest version of each id is kept regardless of arrival order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    isnotnull,
    isnull,
    lit,
    when,
)

from loanstrata.concurrency import run_concurrently
from loanstrata.operators.changes import (
    VERSION_SCHEMA,
    get_pending_batches,
    advance_progress,
    with_null_version,
    upsert_rows,
    get_newer_changes,
)
from loanstrata.operators.cleaning import TableSpec, conform
from loanstrata.operators.dedup import latest_per_key
from loanstrata.operators.frames import union_all
from loanstrata.operators.integrity import (
    REASON,
    ValidationSplit,
    check_parents,
    split_by_reason,
)
from loanstrata.operators.skew import HotKeys, run_of
from loanstrata.plans.silver import CHECKED_TABLES, Silver
from loanstrata.sources.raw import RawTables
from loanstrata.sources.store import StoredTable, TableStore, open_store
from loanstrata.tables import APPLICATIONS, DISBURSEMENTS, FACT_TABLES, INSTALLMENTS

# Raw change feed rows for each of the three fact tables.
Changes = Mapping[TableSpec, DataFrame]

_TABLES = {
    spec: StoredTable(
        spec.name,
        f"{spec.clean_schema}, {REASON} STRING, {VERSION_SCHEMA}",
        key=(spec.key,),
    )
    for spec in FACT_TABLES
}
_INITIAL_QUARANTINE = StoredTable(
    "first_quarantine", f"source_table STRING, record_id STRING, {REASON} STRING"
)
# Index of every installment id seen for each loan, one chunk of ids per row. It lets a single lookup by id find
# both the installments that a batch replaces and those whose loan it changes.
_SCHEDULES = StoredTable(
    "schedules", "disbursement_id STRING, installment_ids ARRAY<STRING>"
)


class MergeResult(NamedTuple):
    """The incoming and affected rows of one batch. Each DataFrame scans only those rows.

    ``former_payouts`` holds the pre-merge state of disbursements that were written or had installments affected.
    """

    applications: DataFrame
    payouts: DataFrame
    installments: DataFrame
    former_payouts: DataFrame
    replaced_installments: DataFrame


class IncrementalSilver:
    """Maintains the three silver fact tables in a ``TableStore``. The caller is responsible for committing.

    Valid and quarantined rows share one table with a ``reason`` column, so a row changes
    status in a single upsert and can never be both valid and quarantined.
    """

    def __init__(self, store: TableStore):
        self._store = store

    def read(self, spec: TableSpec, having: DataFrame | None = None) -> DataFrame:
        """Read a table's valid and quarantined rows with their ``reason``; see ``TableStore.read``."""
        return self._store.read(_TABLES[spec], having)

    def versions(self, spec: TableSpec, having: DataFrame | None = None) -> DataFrame:
        """Like ``read``, but the result may include superseded rows."""
        return self._store.read_all_versions(_TABLES[spec], having)

    def split(self, spec: TableSpec) -> ValidationSplit:
        """Split a table into valid and quarantined rows, matching the output of a full reload."""
        return split_by_reason(self.read(spec).drop("update_id", "updated_at"))

    def quarantine(self) -> DataFrame:
        """Return the id and reason of every quarantined disbursement and installment."""
        return union_all(
            self.read(spec)
            .filter(isnotnull(REASON))
            .select(
                lit(spec.name).alias("source_table"),
                col(spec.key).alias("record_id"),
                REASON,
            )
            for spec in CHECKED_TABLES
        )

    def load(self, silver: Silver, tables: Sequence[TableSpec] = FACT_TABLES) -> None:
        """Run the initial load from the extracts, clustering quarantined disbursements to enable data skipping."""
        dfs = {spec: with_null_version(silver.checked(spec)) for spec in tables}
        dfs[DISBURSEMENTS] = dfs[DISBURSEMENTS].sortWithinPartitions(
            REASON, DISBURSEMENTS.key
        )
        run_concurrently(
            self._store.spark,
            [partial(self._store.replace, _TABLES[spec], dfs[spec]) for spec in tables],
        )

    def winners(self, spec: TableSpec, changes: Changes) -> DataFrame:
        """Return the latest change per id, if newer than the stored version, conformed to the table's schema."""
        return conform(
            get_newer_changes(changes[spec], self.versions(spec), spec.key), spec
        )

    def merge(self, changes: Changes) -> MergeResult:
        """Merge changes into all three tables and revalidate the installments of every upserted disbursement."""
        store = self._store
        snapshot = IncrementalSilver(self._store.snapshot())
        stage_installments = partial(
            store.stage, "arriving_installments", self.winners(INSTALLMENTS, changes)
        )
        loans, incoming = run_concurrently(
            store.spark, [partial(self.merge_loans, changes), stage_installments]
        )
        applications, disbursements = loans
        existing = self._touched_installments(incoming, disbursements)
        loan_ids = union_all(
            df.select("disbursement_id") for df in (incoming, existing, disbursements)
        )

        def merge_installments() -> DataFrame:
            previous = store.stage(
                "former_payouts", snapshot.read(DISBURSEMENTS, having=loan_ids)
            )
            self._route(
                INSTALLMENTS,
                incoming,
                existing,
                upsert_rows(previous, disbursements, DISBURSEMENTS.key),
            )
            return previous

        unindexed = incoming.join(
            existing, ["installment_id", "disbursement_id"], "left_anti"
        )
        previous_disbursements, _ = run_concurrently(
            store.spark,
            [
                merge_installments,
                partial(store.add, _SCHEDULES, _build_schedules(unindexed)),
            ],
        )
        replaced = existing.join(incoming, "installment_id", "left_semi")
        return MergeResult(
            applications, disbursements, incoming, previous_disbursements, replaced
        )

    def merge_loans(self, changes: Changes) -> list[DataFrame]:
        """Merge applications and disbursements, and return the rows written to each table.

        A quarantined disbursement is released once its application arrives.
        """
        # Applications are never deleted, so any stored version shows that an id exists, and only a new id can
        # release a disbursement from quarantine.
        referenced_applications = self.versions(
            APPLICATIONS, having=changes[DISBURSEMENTS].select("application_id")
        )
        known_ids = referenced_applications.select("application_id").union(
            changes[APPLICATIONS].select("application_id")
        )

        def merge_applications() -> DataFrame:
            updates = self.winners(APPLICATIONS, changes)
            return self._store.add(
                _TABLES[APPLICATIONS], updates.withColumn(REASON, lit(None))
            )

        def merge_disbursements() -> DataFrame:
            quarantined = self.read(DISBURSEMENTS).filter(isnotnull(REASON))
            return self._route(
                DISBURSEMENTS,
                self.winners(DISBURSEMENTS, changes),
                quarantined,
                known_ids.distinct(),
            )

        return run_concurrently(
            self._store.spark, [merge_applications, merge_disbursements]
        )

    def _touched_installments(
        self, incoming: DataFrame, disbursements: DataFrame
    ) -> DataFrame:
        """Return a superset of the stored installments that match an incoming id or belong to ``disbursements``."""
        store = self._store
        if not store.has(_SCHEDULES):
            store.replace(_SCHEDULES, _build_schedules(self.versions(INSTALLMENTS)))
        indexed_ids = store.read(
            _SCHEDULES, having=disbursements.select("disbursement_id")
        ).select(explode("installment_ids"))
        ids = store.stage(
            "touched_installment_ids",
            incoming.select("installment_id").union(indexed_ids),
        )
        # At most one installment has a null id, and a lookup by id would miss it.
        null_id_rows = self.read(INSTALLMENTS).filter(isnull("installment_id"))
        return store.stage(
            "touched_installments",
            self.read(INSTALLMENTS, having=ids).unionByName(null_id_rows),
        )

    def _route(
        self,
        spec: TableSpec,
        incoming: DataFrame,
        affected: DataFrame,
        parents: DataFrame,
    ) -> DataFrame:
        """Check the foreign keys of incoming rows and of stored rows whose parent may have changed.

        Upserts all incoming rows, plus any stored rows whose quarantine reason changed.
        """
        candidates = union_all(
            [
                incoming.withColumn("_was", lit("new")),
                affected.withColumnRenamed(REASON, "_was"),
            ]
        )
        # Stage first so that hot key detection reads these few rows instead of rescanning the table.
        candidates = self._store.stage(
            f"{spec.name}_to_check", latest_per_key(candidates, spec.key)
        )
        validated = check_parents(
            candidates, parents, HotKeys(candidates, spec.parent.key), spec.key
        )
        return self._store.add(
            _TABLES[spec], validated.filter(f"NOT {REASON} <=> _was")
        )


def _build_schedules(installments: DataFrame) -> DataFrame:
    grouped = installments.groupBy(
        "disbursement_id", run_of("installment_id").alias("run")
    )
    return grouped.agg(collect_set("installment_id").alias("installment_ids"))


def pending_changes(
    store: TableStore, raw: Mapping[str, DataFrame], tables: Sequence[TableSpec]
) -> tuple[dict[int, int], Changes]:
    """Return the pending batches of the tables' change feeds and their rows. Merging these rows is idempotent."""
    batches = get_pending_batches(
        union_all(raw[spec.feed] for spec in tables), store.progress
    )
    return batches, {
        spec: raw[spec.feed].filter(col("batch_no").isin(*batches))
        for spec in tables
        if batches
    }


def quarantine_release(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the change feeds to the silver tables and report how the quarantine differs from the initial load.

    A late-arriving application releases its disbursement and that disbursement's installments; a correction
    that breaks a foreign key quarantines them.
    """
    raw = RawTables(spark, data_dir)
    store = open_store(spark, output_dir, "quarantine_release")
    silver = IncrementalSilver(store)
    if store.is_new:
        silver.load(Silver(raw))
        store.replace(_INITIAL_QUARANTINE, silver.quarantine())
        store.commit()
    batches, changes = pending_changes(store, raw, FACT_TABLES)
    if batches:
        silver.merge(changes)
        store.commit(**advance_progress(store.progress, batches))

    before = store.read(_INITIAL_QUARANTINE).withColumnRenamed(REASON, "reason_before")
    after = silver.quarantine().withColumnRenamed(REASON, "reason_after")
    outcome = (
        when(isnull("reason_after"), "released")
        .when(isnull("reason_before"), "added")
        .otherwise("held")
    )
    return (
        before.join(after, ["source_table", "record_id"], "full")
        .filter("record_id IS NOT NULL")
        .withColumn("outcome", outcome)
    )
