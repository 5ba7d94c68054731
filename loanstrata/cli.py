"""Command-line interface: the full reload, commands for stored layers and models, and one command per job.

A command's arguments are derived from its function's parameters after ``spark``. Parameters without a default
are positional and the rest become options.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import typing
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

import loanstrata
from loanstrata.catalog import Job, find_jobs
from loanstrata.functions.lending import DEFAULT_CUTOFF
from loanstrata.incremental.bronze_upsert import read_bronze_tables
from loanstrata.incremental.kept_tables import (
    has_silver_tables,
    load_silver_from_state,
    report_from_kept_tables,
)
from loanstrata.models.clusters import assign_clusters
from loanstrata.models.predictions import score_applications, score_loans
from loanstrata.operators.frames import create_literal_df
from loanstrata.plans.fact_views import build_wide_facts
from loanstrata.plans.full_run import run_full_reload
from loanstrata.plans.gold import preview, run_gold
from loanstrata.plans.loan_book import LoanBook
from loanstrata.plans.publishing import (
    set_baseline_and_publish,
    publish_if_baseline_matches,
)
from loanstrata.plans.silver import read_silver
from loanstrata.plans.star_schema import publish_views
from loanstrata.session import build_session
from loanstrata.sources.files import Folder
from loanstrata.sources.raw import RawTables
from loanstrata.sources.store import TableStore

SHOWN_ROWS, SHOWN_CHARACTERS = 150, 120

_CONVERTERS = {date: date.fromisoformat, int: int, int | None: int, float: float}

# Help text for shared parameters. Other parameters are documented in each command's description.
_ARGUMENT_HELP = {
    "input_dir": "folder with <table>.csv for each of the four extracts",
    "layers_dir": "folder that holds the bronze, silver and gold layers",
    "data_dir": "folder with <table>.parquet for each raw table",
    "state_dir": "the output folder of an incremental job whose tables are to be read instead",
    "gate_dir": "folder that holds the pinned totals and the published metrics",
    "model_dir": "the output folder of the job that fitted the model",
    "output_dir": "folder for what the job stores; jobs that follow a feed resume from it",
    "cutoff": "the day on which arrears are reported, as yyyy-mm-dd",
    "files_per_batch": "the most input files in one micro-batch",
}


def run(
    spark: SparkSession, input_dir: str, layers_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Rebuild bronze, silver and the metric files from four CSV extracts; show row counts and metrics."""
    result = run_full_reload(spark, input_dir, layers_dir, cutoff)
    result.row_counts.show(truncate=False)
    return preview(result.metrics).orderBy("metric", "row_no")


def gold(
    spark: SparkSession,
    layers_dir: str,
    cutoff: date = DEFAULT_CUTOFF,
    state_dir: str | None = None,
) -> DataFrame:
    """Rebuild the metric files from the stored silver layer alone, or from an incremental job's state tables."""
    if state_dir:
        return preview(
            report_from_kept_tables(spark, state_dir, layers_dir, cutoff)
        ).orderBy("metric", "row_no")
    return preview(run_gold(spark, layers_dir, cutoff)).orderBy("metric", "row_no")


def sql(
    spark: SparkSession,
    layers_dir: str,
    statement: str,
    cutoff: date = DEFAULT_CUTOFF,
    state_dir: str | None = None,
) -> DataFrame:
    """Run a SQL statement against the star schema built from stored silver or an incremental job's state tables.

    If bronze tables are also stored, ``loan_facts`` and ``installment_facts`` are derived from them.
    """
    if state_dir:
        silver = load_silver_from_state(spark, state_dir, layers_dir)
        bronze = (
            None
            if has_silver_tables(spark, state_dir)
            else read_bronze_tables(spark, state_dir)
        )
    else:
        silver = read_silver(spark, f"{layers_dir}/silver")
        bronze = (
            RawTables(spark, f"{layers_dir}/bronze")
            if Folder(spark, layers_dir).has("bronze")
            else None
        )
    publish_views(
        silver, None if bronze is None else build_wide_facts(LoanBook(bronze), cutoff)
    )
    return spark.sql(statement)


def pin(
    spark: SparkSession, data_dir: str, gate_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Pin a run's silver and gold totals as the baseline and publish its metrics."""
    return set_baseline_and_publish(spark, RawTables(spark, data_dir), gate_dir, cutoff)


def publish(
    spark: SparkSession, data_dir: str, gate_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Publish a run's metrics only if all its totals match the baseline, and show the comparison."""
    return publish_if_baseline_matches(
        spark, RawTables(spark, data_dir), gate_dir, cutoff
    )


def unused_parts(spark: SparkSession, store_dir: str) -> DataFrame:
    """List the folders that an incremental or streaming job no longer reads. Nothing is deleted."""
    return create_literal_df(
        spark,
        [{"path": path} for path in TableStore(spark, store_dir).unused_parts()],
        "path STRING",
    )


def _setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _add_arguments(parser: argparse.ArgumentParser, function: Job) -> None:
    type_hints = typing.get_type_hints(function)
    for name, parameter in list(inspect.signature(function).parameters.items())[1:]:
        if parameter.default is parameter.empty:
            parser.add_argument(name, help=_ARGUMENT_HELP.get(name))
        else:
            parser.add_argument(
                f"--{name.replace('_', '-')}",
                type=_CONVERTERS.get(type_hints[name], str),
                default=parameter.default,
                help=f"{_ARGUMENT_HELP.get(name, '')} (default: %(default)s)",
            )


def build_parser(commands: dict[str, Job]) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per function."""
    common_parser = argparse.ArgumentParser(add_help=False)
    options = common_parser.add_argument_group("session and result")
    options.add_argument(
        "--master",
        help="the Spark master; by default that of spark-submit, or this machine",
    )
    options.add_argument(
        "--conf",
        type=_setting,
        action="append",
        default=[],
        help="a Spark setting as NAME=VALUE",
    )
    options.add_argument(
        "--save",
        metavar="PATH",
        help="write the whole result as Parquet to this new folder",
    )
    options.add_argument(
        "--show",
        metavar="ROWS",
        type=int,
        default=SHOWN_ROWS,
        help="rows to print if not saved",
    )

    parser = argparse.ArgumentParser(prog="loanstrata", description=loanstrata.__doc__)
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for name, function in commands.items():
        description = inspect.getdoc(function).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            parents=[common_parser],
            help=description.splitlines()[0],
            description=description,
        )
        _add_arguments(subparser, function)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    builtin_commands = (
        run,
        gold,
        sql,
        pin,
        publish,
        score_applications,
        score_loans,
        assign_clusters,
        unused_parts,
    )
    run_command(
        {function.__name__: function for function in builtin_commands} | find_jobs(),
        argv,
    )


def run_command(commands: dict[str, Job], argv: Sequence[str] | None = None) -> None:
    """Run the selected command and save or print its result."""
    args = build_parser(commands).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(loanstrata.__name__).setLevel(logging.INFO)

    function = commands[args.command]
    kwargs = {
        name: getattr(args, name)
        for name in list(inspect.signature(function).parameters)[1:]
    }
    result = function(build_session(args.master, dict(args.conf)), **kwargs)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.show, truncate=SHOWN_CHARACTERS)
