"""End-to-end tests from CSV extracts to metric files, using the library and the CLI. All text is synthetic."""

from __future__ import annotations

import csv
from pathlib import Path

import pytest

from loanstrata.catalog import find_jobs
from loanstrata.cli import build_parser, main
from loanstrata.plans.loan_book import loan_book_build, open_book
from loanstrata.plans.metrics import delinquency_rate
from loanstrata.tables import EXTRACTS
from tests.support.folders import add_file, create_data_folder

EDGE_TEXTS = [
    " padded ",
    "   ",
    "a,b",
    '"',
    '""',
    'say "hi"',
    "back\\",
    '\\"',
    "two\nlines",
    "\n",
    "cr\r\nlf",
    "lone\rreturn",
    "#hash",
    "null",
    "\\N",
    "province",
    "Río",
    "Ri\u0301o",
    "\U0001f4b0",
    "x" * 100_000,
]


def write_extracts(
    output_dir: Path, encoding: str = "utf-8", line_terminator: str = "\r\n", **tables
) -> str:
    """Write the four extracts with the standard library CSV writer. Omitted tables get a header-only file."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for spec in EXTRACTS:
        with open(
            output_dir / f"{spec.name}.csv", "w", newline="", encoding=encoding
        ) as file:
            writer = csv.DictWriter(file, spec.columns, lineterminator=line_terminator)
            writer.writeheader()
            writer.writerows(tables.get(spec.name, []))
    return str(output_dir)


def read_metric_csv(layers_dir: Path, name: str) -> list[list[str]]:
    (path,) = (layers_dir / "gold" / name).glob("*.csv")
    with open(path, newline="", encoding="utf-8") as file:
        return list(csv.reader(file))


def test_open_book_rejects_stale_loan_book(spark, tmp_path):
    data_dir = create_data_folder(tmp_path, customers=[("c1",)])
    loan_book_build(spark, data_dir, data_dir)
    assert open_book(spark, data_dir).customers().count() == 1
    add_file(data_dir, "customers", [("c2",)])
    with pytest.raises(ValueError, match="was not built from the extracts beside it"):
        open_book(spark, data_dir)


def test_cli_parses_options_into_typed_job_parameters(spark, sample_dir, tmp_path):
    main(
        [
            "delinquency_backfill",
            sample_dir,
            "--months",
            "2",
            "--cutoff",
            "2025-03-31",
            "--output-dir",
            str(tmp_path),
        ]
    )
    partitions = sorted(
        path.name for path in (tmp_path / "delinquency_history").glob("cutoff_date=*")
    )
    assert partitions == ["cutoff_date=2025-02-28", "cutoff_date=2025-03-31"]


@pytest.mark.parametrize(
    "wrong", [["--cutoff", "15/01/2026"], ["--conf", "no-value"], ["--unknown"]]
)
def test_cli_rejects_invalid_arguments_before_spark_starts(wrong):
    with pytest.raises(SystemExit):
        build_parser(find_jobs()).parse_args(["delinquency_rate", "somewhere", *wrong])
