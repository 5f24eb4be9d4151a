"""Run a job, query the reports, or inspect a warehouse from the command line."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from datetime import date
from decimal import Decimal, InvalidOperation
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from haulhouse.functions.costs import Rates
from haulhouse.jobs import JOBS
from haulhouse.plans.loading import LoadError, build_audit_report, get_finished_loads
from haulhouse.plans.normalize.job import NORMALIZED, normalize_master_strict
from haulhouse.plans.normalize.views import normalized_fleet
from haulhouse.plans.updates.export_merge import merged_fleet
from haulhouse.plans.warehouse import StaleStar, check_warehouse, open_warehouse
from haulhouse.session import get_session
from haulhouse.sources.database import NameTaken
from haulhouse.sources.files import Folder
from haulhouse.sources.fleet import Fleet, SchemaMismatch, FleetSource
from haulhouse.sources.layer import Layer
from haulhouse.sources.scratch import clear_scratch
from haulhouse.streaming.runner import Pace


class CommandError(ValueError):
    """A user-facing error, reported as a message without a traceback."""


_USER_FACING_ERRORS = (
    AnalysisException,
    CommandError,
    FileNotFoundError,
    LoadError,
    NameTaken,
    SchemaMismatch,
    StaleStar,
)


def main(argv: Sequence[str] | None = None) -> int:
    arguments = _build_parser().parse_args(argv)
    if arguments.command == "list":
        for name, job in JOBS.items():
            print(f"{name:34} {inspect.getdoc(job).splitlines()[0]}")
        return 0
    if arguments.command == "describe":
        job = JOBS[arguments.job]
        print(f"{job.__module__}.{job.__name__}\n\n{inspect.getdoc(job)}")
        return 0
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("haulhouse").setLevel(logging.INFO)
    owns_session = SparkSession.getActiveSession() is None
    spark = get_session()
    try:
        arguments.action(spark, arguments)
    except _USER_FACING_ERRORS as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    finally:
        if owns_session:
            clear_scratch(spark)
            spark.stop()
    return 0


def _build_parser() -> argparse.ArgumentParser:
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output",
        help="write the result to this new Parquet directory instead of showing it",
    )
    output_parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows to show (default: 20)",
    )

    parser = argparse.ArgumentParser(prog="haulhouse", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="name every job")
    commands.add_parser("describe", help="say what a job does").add_argument(
        "job", choices=JOBS, metavar="JOB"
    )

    run = commands.add_parser("run", parents=[output_parser], help="run a job")
    run.set_defaults(action=_run)
    run.add_argument("job", choices=JOBS, metavar="JOB")
    source = run.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--data", help="folder with the input tables, each as <name>.parquet"
    )
    source.add_argument(
        "--normalized",
        metavar="WAREHOUSE",
        help="read this warehouse's normalised tables instead",
    )
    source.add_argument(
        "--merged",
        metavar="WAREHOUSE",
        help="read this warehouse's merged tables instead",
    )
    source.add_argument(
        "--catalog",
        metavar="DATABASE",
        help="read the tables of this catalog database instead",
    )
    run.add_argument(
        "--warehouse",
        help="folder for what the job stores; without one it is a trial run",
    )
    run.add_argument(
        "--database", help="catalog database to publish to (default: haulhouse)"
    )
    run.add_argument(
        "--export", help="name of the export table to merge (default: fleet_master)"
    )
    run.add_argument(
        "--strict",
        action="store_true",
        help="fail at the first bad row instead of quarantining it",
    )
    run.add_argument(
        "--gapless-ids",
        action="store_true",
        help="number rows 1, 2, 3, ... alike in every run",
    )
    run.add_argument(
        "--ignore-padding",
        action="store_true",
        help="take no notice of trailing spaces in the export",
    )
    run.add_argument(
        "--if-changed",
        action="store_true",
        help="refresh only the layers that are out of date",
    )
    run.add_argument(
        "--incremental",
        action="store_true",
        help="add only the new rows to co-located tables",
    )
    run.add_argument(
        "--periods",
        metavar="CONDITION",
        help="periods to account for, e.g. 'year = 2023'",
    )
    run.add_argument(
        "--hours-per-day", type=int, help="paid hours per workshop day (default: 8)"
    )
    run.add_argument(
        "--fuel-price", type=_price, help="price of a litre of fuel (default: 100)"
    )
    run.add_argument(
        "--cutoff",
        type=date.fromisoformat,
        help="first date that a model may not learn from",
    )
    run.add_argument(
        "--every",
        help="keep a stream running and look for files this often, e.g. '5 minutes'",
    )
    run.add_argument(
        "--files-per-batch", type=int, help="most files that a stream takes at once"
    )
    run.add_argument(
        "--max-pieces",
        type=int,
        help="batches that a stream keeps side by side in a partition",
    )

    sql = commands.add_parser(
        "sql", parents=[output_parser], help="query the stored tables and the reports"
    )
    sql.set_defaults(action=_sql)
    sql.add_argument("statement")
    sql.add_argument("--warehouse", required=True)
    sql.add_argument(
        "--data",
        help="refuse the star unless it was built from the tables in this folder",
    )

    for name, action in (
        ("audit", _audit),
        ("verify", _verify),
        ("leftovers", _leftovers),
    ):
        command = commands.add_parser(name, help=action.__doc__)
        command.set_defaults(action=action)
        command.add_argument("--warehouse", required=True)
    return parser


def _price(text: str) -> Decimal:
    try:
        return Decimal(text)
    except InvalidOperation:
        raise argparse.ArgumentTypeError(f"{text!r} is not a price") from None


def _drop_unset_options(**options: Any) -> dict[str, Any]:
    return {
        name: value
        for name, value in options.items()
        if value is not None and value is not False
    }


def _run(spark: SparkSession, arguments: argparse.Namespace) -> None:
    rate_options = _drop_unset_options(
        hours_per_day=arguments.hours_per_day, fuel_price=arguments.fuel_price
    )
    stream_options = _drop_unset_options(
        every=arguments.every,
        files_per_batch=arguments.files_per_batch,
        max_pieces=arguments.max_pieces,
    )
    options = _drop_unset_options(
        warehouse_dir=arguments.warehouse,
        database=arguments.database,
        export=arguments.export,
        strict=arguments.strict,
        gapless_ids=arguments.gapless_ids,
        ignore_padding=arguments.ignore_padding,
        if_changed=arguments.if_changed,
        incremental=arguments.incremental,
        periods=arguments.periods,
        cutoff=arguments.cutoff,
        rates=Rates(**rate_options) if rate_options else None,
        pace=Pace(**stream_options) if stream_options else None,
    )
    job = JOBS[arguments.job]
    if not arguments.data and "data_dir" in inspect.signature(job).parameters:
        raise CommandError(
            f"{arguments.job} follows arriving files, so it needs --data"
        )
    source = _resolve_source(spark, arguments)
    try:
        inspect.signature(job).bind(spark, source, **options)
    except TypeError as error:
        raise CommandError(f"{arguments.job}: {error}") from None
    result = job(spark, source, **options)
    _write_or_show(result, arguments)
    if job is normalize_master_strict and (
        failed_load := result.filter("status = 'failed'").first()
    ):
        raise CommandError(f"Load {failed_load.load_name} failed")


def _resolve_source(spark: SparkSession, arguments: argparse.Namespace) -> FleetSource:
    if arguments.normalized:
        return normalized_fleet(Layer(spark, arguments.normalized, NORMALIZED))
    if arguments.merged:
        return merged_fleet(spark, arguments.merged)
    return arguments.data or Fleet.from_catalog(spark, arguments.catalog)


def _sql(spark: SparkSession, arguments: argparse.Namespace) -> None:
    open_warehouse(spark, arguments.warehouse, arguments.data)
    _write_or_show(spark.sql(arguments.statement), arguments)


def _write_or_show(result: DataFrame, arguments: argparse.Namespace) -> None:
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(arguments.show, truncate=False)


def _get_existing_layers(spark: SparkSession, warehouse_dir: str) -> dict[str, Layer]:
    layers = {
        name: Layer(spark, warehouse_dir, name)
        for name in Folder(spark, warehouse_dir).list()
    }
    if not any(layer.version for layer in layers.values()):
        raise FileNotFoundError(f"Nothing has been stored in {warehouse_dir}")
    return {name: layer for name, layer in layers.items() if layer.version}


def _audit(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """show each layer's progress, finished loads and last failure"""
    for name, layer in _get_existing_layers(spark, arguments.warehouse).items():
        metadata = _drop_unset_options(**layer.marks | {"loads": None, "served": None})
        print(name, *(f"{key}={value}" for key, value in metadata.items()), sep="\n  ")
        if loads := get_finished_loads(layer):
            build_audit_report(layer).show(len(loads), truncate=False)


def _verify(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """check the key, foreign key, null and length constraints of every stored table"""
    rules = check_warehouse(spark, arguments.warehouse).collect()
    violations = [
        f"{rule.table_name}: {rule.rule} ({rule.row_count} rows)"
        for rule in rules
        if not rule.passed
    ]
    if violations:
        raise CommandError("\n".join(violations))
    print(f"All {len(rules)} rules hold.")


def _leftovers(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """list orphaned directories that no table references"""
    for layer in _get_existing_layers(spark, arguments.warehouse).values():
        for path in layer.leftovers():
            print(path)
