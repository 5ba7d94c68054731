"""Join computed results back to their source rows, allowing for null or non-unique ids and duplicate rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, spark_partition_id, struct, xxhash64

from loanstrata.operators.dedup import top_n_per_key
from loanstrata.operators.skew import HotKeys


def row_key(id_col: str, *content_cols: str) -> Column:
    """Build a non-null join key. A 64-bit content hash distinguishes rows with null or non-unique ids."""
    return struct(
        col(id_col).alias("id"), xxhash64(*content_cols).alias("content")
    ).alias("key")


def task_salt(column: str) -> Column:
    """Build a salt that differs between identical rows in different partitions and is stable across task retries."""
    return struct(column, spark_partition_id())


class KeyedRows:
    """A DataFrame keyed by ``row_key``, with skew handling for heavily duplicated rows."""

    def __init__(self, rows: DataFrame):
        self._rows, self._hot = rows, HotKeys(rows, "key")

    def thinned(self, copies: int, order_by: Column | str = "key") -> DataFrame:
        """Limit each hot key to its first ``copies`` rows by ``order_by``, keeping all rows of other keys."""
        if not self._hot.loads:
            return self._rows
        capped_df = top_n_per_key(
            self._rows.filter(self._hot.is_hot), ["key"], [order_by], copies, "_copy"
        ).drop("_copy")
        return self._rows.filter(~self._hot.is_hot).unionByName(capped_df)

    def joined(self, results: DataFrame) -> DataFrame:
        """Left join ``results``, which must have at most one row per key, salting any hot keys."""
        if not self._hot.loads:
            return self._rows.join(results, "key", "left")
        salted_df = self._hot.scatter(self._rows, task_salt("key"), "_salt")
        return salted_df.join(
            self._hot.replicate(results, "_salt"), ["key", "_salt"], "left"
        ).drop("_salt")
