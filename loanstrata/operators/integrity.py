"""Foreign key checks that quarantine rows instead of dropping them."""

from __future__ import annotations

from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnotnull, isnull, lit, when

from loanstrata.operators.dedup import make_dedup_step
from loanstrata.operators.parcels import BUCKET, PackedShuffle
from loanstrata.operators.skew import HotKeys, lookup_join, run_of

# The quarantine reason column and its values. It is null for clean rows.
REASON = "reason"
NULL_PARENT = "null_parent"
MISSING_PARENT = "missing_parent"
QUARANTINED_PARENT = "quarantined_parent"

# The column that marks a stored row as clean or quarantined, and its values.
ROUTE = "route"
_CLEAN, _QUARANTINE = "clean", "quarantine"


class ValidationSplit(NamedTuple):
    """The two outputs of a check. They share a schema, and every input row is in exactly one."""

    clean: DataFrame
    quarantined: DataFrame


def check_parents(
    children: DataFrame, parents: DataFrame, hot: HotKeys, child_id: str
) -> DataFrame:
    """Validate each child's foreign key and add ``reason``. One join yields both clean and quarantined rows.

    The foreign key is the only column of ``hot``, and ``parents`` must be unique on it. If the
    parents have a ``reason`` from their own check, their quarantine cascades to their children.
    """
    (foreign_key,) = hot.columns
    parent_is_clean = isnull(REASON) if REASON in parents.columns else lit(True)
    joined = lookup_join(
        children,
        parents.select(foreign_key, parent_is_clean.alias("_is_clean")),
        hot,
        child_id,
        "left",
    )
    reason = expr(f"""
        CASE WHEN `{foreign_key}` IS NULL THEN '{NULL_PARENT}'
             WHEN _is_clean IS NULL THEN '{MISSING_PARENT}'
             WHEN NOT _is_clean THEN '{QUARANTINED_PARENT}' END""")
    return joined.select(*children.columns, reason.alias(REASON))


def find_invalid_references(
    children: PackedShuffle, parents: DataFrame, foreign_key: str
) -> DataFrame:
    """Return each bucket's ``foreign_key`` values that fail ``check_parents``, with their ``reason``."""
    references = children.values(foreign_key)
    # Each value occurs at most once per bucket, so there are no hot keys.
    hot = HotKeys(references, foreign_key)
    hot.loads = {}
    return check_parents(references, parents, hot, BUCKET).filter(isnotnull(REASON))


def deduplicate_and_check_parents(
    children: DataFrame, parents: DataFrame, foreign_key: str, child_id: str
) -> DataFrame:
    """Deduplicate the children and validate ``foreign_key``, shuffling the children only once.

    Equivalent to ``greatest_in_runs`` followed by ``check_parents``. Only each bucket's distinct foreign
    keys are joined to the parents, and only the invalid ones are joined back.
    """
    deduplicate = make_dedup_step(child_id)
    shuffle = PackedShuffle(children, run_of(child_id), deduplicate)
    invalid_references = find_invalid_references(shuffle, parents, foreign_key)

    def deduplicate_and_flag(table: pa.Table, violations: pa.Table) -> pa.Table:
        table = deduplicate(table)
        if not len(violations):
            return table.append_column(REASON, pa.nulls(len(table), pa.string()))
        return table.append_column(
            REASON,
            violations[REASON].take(
                pc.index_in(table[foreign_key], violations[foreign_key])
            ),
        )

    return shuffle.meet(
        invalid_references, deduplicate_and_flag, invalid_references.schema[REASON]
    )


def split_by_reason(checked: DataFrame) -> ValidationSplit:
    """Split the output of ``check_parents`` into clean and quarantined rows."""
    return ValidationSplit(
        checked.filter(isnull(REASON)).drop(REASON),
        checked.filter(isnotnull(REASON)).drop(REASON),
    )


def with_route(checked: DataFrame) -> DataFrame:
    """Replace ``reason`` with ``ROUTE``. Partitioning by it writes clean and quarantined rows in one pass."""
    return checked.withColumn(
        ROUTE, when(isnull(REASON), _CLEAN).otherwise(_QUARANTINE)
    ).drop(REASON)


def split_by_route(routed: DataFrame) -> ValidationSplit:
    """Split the output of ``with_route`` into clean and quarantined rows."""
    return ValidationSplit(
        *(
            routed.filter(f"{ROUTE} = '{route}'").drop(ROUTE)
            for route in (_CLEAN, _QUARANTINE)
        )
    )
