"""Helpers for creating small test datasets as DataFrames or raw Parquet tables."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from loanstrata.sources.raw import SCHEMAS

_TYPES = {
    "STRING": pa.string(),
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "BOOLEAN": pa.bool_(),
    "DATE": pa.date32(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}

Record = Mapping[str, object] | Sequence[object]


def _table(records: Iterable[Record], schema_ddl: str) -> pa.Table:
    schema = pa.schema(
        (name, _TYPES[data_type])
        for name, data_type in map(str.split, schema_ddl.split(", "))
    )
    rows = [
        record if isinstance(record, Mapping) else dict(zip(schema.names, record))
        for record in records
    ]
    return pa.Table.from_pylist(rows, schema)


def create_df(
    spark: SparkSession, records: Iterable[Record], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from dicts or tuples in column order. Missing values become null."""
    return spark.createDataFrame(_table(records, schema_ddl), schema_ddl)


def add_file(data_dir: Path | str, table: str, records: Iterable[Record]) -> None:
    """Append one Parquet file to a raw table. Accepts the same record formats as ``create_df``."""
    path = Path(data_dir) / f"{table}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _table(records, SCHEMAS[table]), path / f"{uuid.uuid4().hex}.parquet"
    )


def create_data_folder(data_dir: Path, **tables: Iterable[Record]) -> str:
    """Write all raw tables to ``data_dir`` and return its path. Omitted tables are written empty."""
    for table in SCHEMAS:
        add_file(data_dir, table, tables.pop(table, []))
    assert not tables, f"unknown tables: {list(tables)}"
    return str(data_dir)


def read_records(data_dir: Path | str, table: str) -> list[dict[str, object]]:
    return pq.read_table(Path(data_dir) / f"{table}.parquet").to_pylist()
