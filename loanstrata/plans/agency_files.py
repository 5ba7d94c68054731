"""Ingestion of agency CSV files of applications, which may have differing headers and malformed rows.

The input is a table of lines (``file_name``, ``line_number``, ``raw_line``). Each header is parsed
into the positions of the expected columns and joined to its file's lines, so no file has to be
processed by a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    array_size,
    bit_xor,
    col,
    count,
    expr,
    lit,
    regexp_replace,
    transform,
    trim,
    when,
    xxhash64,
)

from loanstrata.functions.csv_text import field_value, split_fields
from loanstrata.functions.parsing import is_blank
from loanstrata.operators.skew import HotKeys, lookup_join
from loanstrata.sources.outputs import replace_tables
from loanstrata.sources.raw import AGENCY_LINES, read_raw
from loanstrata.sources.workspace import job_folder, materialize
from loanstrata.tables import APPLICATIONS

# Values of the ``shape`` column: the result of validating a line against its header.
OK = "ok"
SHORT = "short"
LONG = "long"
BROKEN = "broken"


def _parse_headers(lines: DataFrame) -> DataFrame:
    """Return each file's column names, or null if its first line is blank or has invalid quoting."""
    header_text = regexp_replace("raw_line", r"\A\x{FEFF}|\r\z", "")
    headers = lines.filter("line_number = 1").select(
        "file_name", header_text.alias("text")
    )
    header_columns = when(
        ~is_blank(col("text")), transform(split_fields(col("text")), field_value)
    )
    return headers.select("file_name", header_columns.alias("names"))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each data line into the nine application columns as strings, plus the line's ``shape``.

    Blank lines are skipped. ``raw_line`` is kept for every line that is not ``ok``.
    """
    layouts = _parse_headers(lines).select(
        "file_name",
        array_size("names").alias("width"),
        array(
            *[
                array_position("names", name).cast("int")
                for name in APPLICATIONS.columns
            ]
        ).alias("positions"),
    )
    line_text = expr(
        "left(raw_line, length(raw_line) - int(endswith(raw_line, chr(13))))"
    )
    data_lines = lines.filter("line_number != 1").filter(trim(line_text) != "")
    joined_df = lookup_join(
        data_lines, layouts, HotKeys(lines, "file_name"), "line_number", "left"
    )

    width_diff = array_size("fields") - col("width")
    shape = (
        when(width_diff == 0, OK)
        .when(width_diff < 0, SHORT)
        .when(width_diff > 0, LONG)
        .otherwise(BROKEN)
    )
    columns = {
        name: expr(f"get(fields, positions[{index}] - 1)")
        for index, name in enumerate(APPLICATIONS.columns)
    }
    return (
        joined_df.withColumn("fields", split_fields(line_text))
        .withColumns({**columns, "shape": shape})
        .select(
            "file_name",
            "line_number",
            *[field_value(col(name)).alias(name) for name in APPLICATIONS.columns],
            "shape",
            when(col("shape") != OK, col("raw_line")).alias("raw_line"),
        )
    )


def check_headers(lines: DataFrame) -> DataFrame:
    """Return one row per file whose header does not match the nine expected columns in order.

    ``problem`` is the first match among ``unreadable``, ``missing_columns``, ``extra_columns``
    and ``reordered``. Column lists are returned as comma-separated strings.
    """
    expected_columns = lit(list(APPLICATIONS.columns))
    header_columns = col("names")
    missing_columns = array_except(expected_columns, header_columns)
    problem = (
        when(header_columns.isNull(), "unreadable")
        .when(array_size(missing_columns) > 0, "missing_columns")
        .when(array_size(header_columns) > len(APPLICATIONS.columns), "extra_columns")
        .otherwise("reordered")
    )
    return (
        lines.groupBy("file_name")
        .agg(count("*").alias("line_count"))
        .join(_parse_headers(lines), "file_name", "left")
        .filter(~header_columns.eqNullSafe(expected_columns))
        .select(
            "file_name",
            "line_count",
            problem.alias("problem"),
            array_join(missing_columns, ",").alias("missing_columns"),
            array_join(array_except(header_columns, expected_columns), ",").alias(
                "unknown_columns"
            ),
        )
    )


def application_file_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load agency files by header name into a table of string columns, and write a header mismatch report.

    Agencies reorder, omit and add columns, so position alone is unreliable. A line's ``shape`` indicates whether
    it has fewer or more fields than its header, or has invalid quoting; the output table retains the raw
    text of these malformed lines.
    """
    lines = read_raw(spark, data_dir, AGENCY_LINES)
    tables = {
        "agency_applications": parse_lines(lines),
        "agency_headers": check_headers(lines),
    }
    written_tables = replace_tables(
        spark, tables, job_folder(spark, output_dir, "agency")
    )
    return written_tables["agency_applications"].drop("raw_line")


def agency_header_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report header mismatches per agency file so that the senders can be notified."""
    return check_headers(read_raw(spark, data_dir, AGENCY_LINES))


def resent_agency_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find agency files that are exact duplicates, treating the first by file name as the original.

    Files are compared by a 128-bit fingerprint that XORs the hashes of their numbered lines, so a file's lines
    need not be sorted or co-located. Header-only files are excluded because they match trivially.
    """
    line_hashes = (
        xxhash64("line_number", "raw_line"),
        xxhash64("raw_line", "line_number"),
    )
    fingerprints = materialize(
        read_raw(spark, data_dir, AGENCY_LINES)
        .groupBy("file_name")
        .agg(
            count("*").alias("line_count"),
            array(*map(bit_xor, line_hashes)).alias("content"),
        )
        .filter("line_count > 1")
    )
    originals = fingerprints.groupBy("content").agg(
        F.min("file_name").alias("original_file_name")
    )
    return (
        lookup_join(
            fingerprints, originals, HotKeys(fingerprints, "content"), "file_name"
        )
        .filter("file_name != original_file_name")
        .select("file_name", "original_file_name", "line_count")
    )
