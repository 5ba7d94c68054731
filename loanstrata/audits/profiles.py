"""Profiling of the raw extracts, run before cleaning to determine which rules are needed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    when,
)

from loanstrata.functions.numbers import sum_or_zero, sum_columns
from loanstrata.functions.parsing import parse_day_first_date, iso_date, mixed_date
from loanstrata.operators.cleaning import TableSpec, typed
from loanstrata.operators.frames import (
    explode_records,
    create_literal_df,
    alias_columns,
    summarize_columns,
    union_all,
)
from loanstrata.operators.skew import HotKeys
from loanstrata.sources.raw import RawTables
from loanstrata.tables import EXTRACTS, FACT_TABLES


def _with_table_name(
    df: DataFrame, spec: TableSpec, output_col: str = "table_name"
) -> DataFrame:
    return df.select(lit(spec.name).alias(output_col), "*")


def _duplicate_key_versions(df: DataFrame, key: str) -> DataFrame:
    """Return the distinct rows of each duplicated key, with their count in ``_copies``. Null is treated as a key.

    Grouping by every string column is slow, so it is limited to duplicated keys. Hot keys are known
    duplicates and bypass the window that detects the rest.
    """
    is_hot = HotKeys(df, key).is_hot
    with_counts = df.filter(~is_hot).withColumn(
        "_rows", count("*").over(Window.partitionBy(key))
    )
    duplicates = (
        with_counts.filter("_rows > 1").drop("_rows").unionByName(df.filter(is_hot))
    )
    return duplicates.groupBy(*df.columns).agg(count("*").alias("_copies"))


def count_duplicates(df: DataFrame, key: str) -> DataFrame:
    """Return one row with counts of exact duplicates, null ids, distinct ids and ids with conflicting rows."""
    row_counts = df.selectExpr(
        "count(*) AS row_count", f"count({key}) AS identified_count"
    )
    duplicate_counts = (
        _duplicate_key_versions(df, key)
        .groupBy(key)
        .agg(*alias_columns(_rows=F.sum("_copies"), _versions=count("*")))
        .selectExpr(
            "sum(_rows - _versions) AS copy_count",
            f"sum(_rows - 1) FILTER (WHERE {key} IS NOT NULL) AS surplus_count",
            f"count({key}) FILTER (WHERE _versions > 1) AS conflicting_id_count",
        )
    )
    totals = union_all([row_counts, duplicate_counts]).agg(
        *sum_columns(*row_counts.columns, *duplicate_counts.columns)
    )
    return totals.selectExpr(
        "row_count",
        "copy_count",
        "row_count - identified_count AS null_id_count",
        "identified_count - surplus_count AS id_count",
        "conflicting_id_count",
    )


def _name_if_varying(name: str) -> Column:
    """Build an aggregate that returns the column name if it has multiple distinct values, counting null as a value."""
    return expr(
        f"if(min({name}) != max({name}) OR count({name}) NOT IN (0, count(*)), '{name}', NULL)"
    )


def find_conflicts(df: DataFrame, key: str) -> DataFrame:
    """Return the ids with conflicting rows and the columns in which those rows differ."""
    differing_columns = concat_ws(
        ",", *[_name_if_varying(name) for name in df.columns if name != key]
    )
    return (
        _duplicate_key_versions(df.filter(isnotnull(key)), key)
        .groupBy(col(key).alias("record_id"))
        .agg(
            *alias_columns(
                row_count=F.sum("_copies"),
                version_count=count("*"),
                differing_columns=differing_columns,
            )
        )
        .filter("version_count > 1")
    )


def profile_text_columns(df: DataFrame) -> DataFrame:
    """Return the null, blank and space-padded counts and the maximum length of each string column."""
    return summarize_columns(
        df,
        row_count="count(*)",
        null_count="count(*) - count({column})",
        blank_count="count_if(trim({column}) = '')",
        padded_count="count_if(trim({column}) NOT IN ('', {column}))",
        max_length="max(length({column}))",
    ).drop("column_position")


def count_orphans(children: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """Return one row with counts of child rows whose foreign key is null or has no matching parent."""
    parent_keys = parents.select(key).distinct().withColumn("_found", lit(True))
    is_orphan = isnotnull(key) & isnull("_found")
    return (
        children.groupBy(key)
        .count()
        .join(parent_keys, key, "left")
        .agg(
            *alias_columns(
                row_count=sum_or_zero("count"),
                null_count=sum_or_zero(when(isnull(key), col("count"))),
                orphan_count=sum_or_zero(when(is_orphan, col("count"))),
                missing_parent_count=count_if(is_orphan),
            )
        )
    )


def count_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return value frequencies for the given columns as ``column_name``, ``text`` and ``count``."""
    return (
        df.unpivot([], list(columns), "column_name", "text")
        .groupBy("column_name", "text")
        .count()
    )


def count_parse_failures(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Count the non-null values that parse to null in each typed column, and report the most frequent one."""
    failures = {
        name: when(isnull(typed(name, column_type)), col(name))
        for name, column_type in spec.types.items()
    }
    parse_results = df.select(
        explode_records(
            {"column_name": name, "filled": isnotnull(name), "failure": text}
            for name, text in failures.items()
        )
    )
    counts = parse_results.groupBy("column_name", "failure").agg(
        count_if("filled").alias("count")
    )
    typed_columns = create_literal_df(
        df.sparkSession, [{"column_name": n} for n in spec.types], "column_name STRING"
    )
    is_failure = isnotnull("failure")
    return (
        union_all([counts, typed_columns])
        .groupBy("column_name")
        .agg(
            *alias_columns(
                filled_count=sum_or_zero("count"),
                failed_count=sum_or_zero(when(is_failure, col("count"))),
                commonest_failure=min_by(
                    "failure", when(is_failure, struct(-col("count"), "failure"))
                ),
            )
        )
    )


def profile_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact duplicates, null ids and ids with conflicting rows in each extract.

    Exact duplicates are safe to drop. Conflicts need a resolution rule and are listed by ``key_conflicts``.
    """
    raw = RawTables(spark, data_dir)
    return union_all(
        _with_table_name(count_duplicates(raw[spec.name], spec.key), spec)
        for spec in EXTRACTS
    )


def key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ids with conflicting raw rows. Cleaning either discards such rows or counts each of them."""
    raw = RawTables(spark, data_dir)
    return union_all(
        _with_table_name(find_conflicts(raw[spec.name], spec.key), spec)
        for spec in EXTRACTS
    )


def profile_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile null, blank and padded values and the maximum length of every raw column.

    All raw rows are counted, including duplicates. Only the ASCII space is treated as whitespace.
    """
    raw = RawTables(spark, data_dir)
    return union_all(
        _with_table_name(profile_text_columns(raw[spec.name]), spec)
        for spec in EXTRACTS
    )


def profile_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and unmatched values in the three foreign keys, checking each against its raw parent table.

    Orphan status does not cascade. Many orphans sharing a few missing parents suggest an incomplete parent extract.
    """
    raw = RawTables(spark, data_dir)
    return union_all(
        _with_table_name(
            count_orphans(raw[spec.name], raw[spec.parent.name], spec.parent.key),
            spec,
            "child_table",
        )
        for spec in FACT_TABLES
    )


def profile_date_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the formats found in each raw date column, with the date range per format.

    Every column is checked for both known formats, to show where a parser needs the day-first fallback.
    """
    raw = RawTables(spark, data_dir)
    value_counts = union_all(
        count_values(
            raw[spec.name],
            [
                name
                for name, column_type in spec.types.items()
                if column_type.sql_type == "DATE"
            ],
        )
        for spec in EXTRACTS
    )
    text = col("text")
    format_kind = (
        when(isnull(text), "missing")
        .when(isnotnull(iso_date(text)), "iso")
        .when(isnotnull(parse_day_first_date(text)), "day_first")
        .otherwise("other")
    )
    parsed_date = mixed_date(text)
    return value_counts.groupBy("column_name", format_kind.alias("format_kind")).agg(
        *alias_columns(
            row_count=F.sum("count"),
            first_date=F.min(parsed_date),
            last_date=F.max(parsed_date),
        )
    )


def parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw values in each column that type conversion would silently turn into null.

    Each column is checked with its own parser. The most frequent invalid value usually reveals a new
    upstream format.
    """
    raw = RawTables(spark, data_dir)
    return union_all(
        _with_table_name(count_parse_failures(raw[spec.name], spec), spec)
        for spec in EXTRACTS
    )
