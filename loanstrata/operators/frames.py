"""DataFrame helpers for building reports."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    expr,
    from_json,
    get,
    inline,
    lit,
    named_struct,
    posexplode,
)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each column with the name of its keyword argument."""
    return [column.alias(name) for name, column in columns.items()]


def explode_records(records: Iterable[Mapping[str, object]]) -> Column:
    """Build a generator that explodes each input row into one row per record. Values are columns or literals."""
    structs = [
        named_struct(*[lit(part) for field in record.items() for part in field])
        for record in records
    ]
    return inline(array(*structs))


def create_literal_df(
    spark: SparkSession, records: Iterable[Mapping[str, object]], schema: str
) -> DataFrame:
    """Create a small DataFrame of literal records, such as a job log, that evaluates without a Python worker."""
    records_json = lit(json.dumps(list(records), default=str))
    return spark.range(0, 1, 1, 1).select(
        inline(from_json(records_json, f"ARRAY<STRUCT<{schema}>>"))
    )


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it are optimized away."""
    return create_literal_df(spark, [], schema).limit(0)


def summarize_columns(df: DataFrame, **measures: str) -> DataFrame:
    """Return one row per column with its name, 1-based position and the given measures, in a single scan.

    Each measure is a SQL aggregate expression with a ``{column}`` placeholder.
    """
    # Column names come from file headers and may contain any character, so the SQL uses positional names.
    renamed = df.toDF(*[f"c{position}" for position in range(len(df.columns))])
    sql_template = ", ".join(
        f"{aggregate} AS {name}" for name, aggregate in measures.items()
    )
    summaries = array(
        *[
            expr(f"struct({sql_template.format(column=column)})")
            for column in renamed.columns
        ]
    )
    return renamed.select(posexplode(summaries)).select(
        *alias_columns(
            column_name=get(lit(df.columns), "pos"), column_position=col("pos") + 1
        ),
        "col.*",
    )
