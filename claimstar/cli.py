"""Clean medical claims, load them into a star schema and analyse denials."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from claimstar.catalog import JOBS, writes_tables
from claimstar.model.measures import MEASURES, evaluate
from claimstar.model.star import Star
from claimstar.plans.end_to_end import Stage, StageOrderError, run_from_files
from claimstar.plans.facts import ConstraintError
from claimstar.plans.file_audit import FILE_AUDIT
from claimstar.plans.loading import RECONCILIATION, OnViolation
from claimstar.plans.staging import staging_row_counts
from claimstar.session import build_session
from claimstar.sources.warehouse import Warehouse


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        for name, job in JOBS.items():
            print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")
        return
    if (
        options.command == "run"
        and options.warehouse
        and not writes_tables(JOBS[options.job])
    ):
        parser.error(
            f"{options.job} keeps no warehouse; use --save to store its result"
        )

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("claimstar").setLevel(logging.INFO)
    try:
        result = options.handler(build_session(), options)
    except (ConstraintError, StageOrderError, FileNotFoundError) as error:
        parser.exit(1, f"{type(error).__name__}: {error}\n")
    if result is None:
        return
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(options.rows, truncate=False)


def _run_job(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    job_kwargs = {"output": options.warehouse} if options.warehouse else {}
    return JOBS[options.job](spark, options.tables, **job_kwargs)


def _load_files(spark: SparkSession, options: argparse.Namespace) -> DataFrame | None:
    warehouse = run_from_files(
        spark,
        options.files,
        options.warehouse,
        options.stages,
        on_violation=options.violations,
        other_date_formats=options.date_formats,
        audit_files=options.audit_files,
    )
    if Stage.STAGE in options.stages:
        staging_row_counts(warehouse).orderBy("tbl").show(truncate=False)
    if Stage.LOAD in options.stages and options.audit_files:
        warehouse.read(FILE_AUDIT).orderBy("kind", "file_name").show(
            options.rows, truncate=False
        )
    return warehouse.read(RECONCILIATION) if Stage.LOAD in options.stages else None


def _run_measures(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    star = (
        Star.from_folder(spark, options.tables)
        if options.tables
        else Star(Warehouse(spark, options.warehouse).read)
    )
    slicers = defaultdict(list)
    for attribute, value in options.slice:
        slicers[attribute].append(value)
    return evaluate(star, options.measures, options.by, slicers).orderBy(
        *options.by or options.measures
    )


def _run_query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    Warehouse(spark, options.warehouse).create_views()
    return spark.sql(options.statement)


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, options.warehouse)
    for name in warehouse.table_names:
        warehouse.compact(name)
    for folder in warehouse.unused_folders():
        print(folder)


def _parse_slicer(text: str) -> tuple[str, str]:
    attribute, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("expected ATTRIBUTE=VALUE")
    return attribute, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="claimstar", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--rows", type=int, default=40, help="how many rows of the result to show"
    )
    output_parser.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the whole result to a new Parquet folder instead",
    )

    commands.add_parser("list", help="list the jobs")

    run = commands.add_parser(
        "run", parents=[output_parser], help="run a job on a folder of Parquet tables"
    )
    run.add_argument("job", choices=JOBS, metavar="JOB")
    run.add_argument("--tables", required=True, metavar="FOLDER")
    run.add_argument(
        "--warehouse",
        metavar="FOLDER",
        help="where a job that writes keeps its tables between runs",
    )
    run.set_defaults(handler=_run_job)

    load = commands.add_parser(
        "load-files",
        parents=[output_parser],
        help="go from CSV files to the published reports",
    )
    load.add_argument("--files", required=True, metavar="FOLDER")
    load.add_argument("--warehouse", required=True, metavar="FOLDER")
    load.add_argument(
        "--stages", nargs="+", type=Stage, choices=list(Stage), default=list(Stage)
    )
    load.add_argument(
        "--violations",
        type=OnViolation,
        choices=list(OnViolation),
        default=OnViolation.SET_ASIDE,
    )
    load.add_argument(
        "--date-formats",
        nargs="+",
        default=[],
        metavar="PATTERN",
        help="also accept dates like these",
    )
    load.add_argument(
        "--audit-files",
        action="store_true",
        help="report what became of each file's lines",
    )
    load.set_defaults(handler=_load_files)

    measure = commands.add_parser(
        "measure",
        parents=[output_parser],
        help="evaluate measures by attributes under slicers",
    )
    measure.add_argument(
        "measures",
        nargs="+",
        choices=MEASURES,
        metavar="MEASURE",
        help=", ".join(MEASURES),
    )
    source = measure.add_mutually_exclusive_group(required=True)
    source.add_argument("--tables", metavar="FOLDER")
    source.add_argument("--warehouse", metavar="FOLDER")
    measure.add_argument("--by", nargs="+", default=[], metavar="ATTRIBUTE")
    measure.add_argument(
        "--slice",
        nargs="+",
        action="extend",
        type=_parse_slicer,
        default=[],
        metavar="ATTRIBUTE=VALUE",
    )
    measure.set_defaults(handler=_run_measures)

    sql = commands.add_parser(
        "sql", parents=[output_parser], help="query a warehouse's tables with Spark SQL"
    )
    sql.add_argument("statement")
    sql.add_argument("--warehouse", required=True, metavar="FOLDER")
    sql.set_defaults(handler=_run_query)

    compact = commands.add_parser(
        "compact",
        help="merge small appends, and print the folders that are no longer used",
    )
    compact.add_argument("--warehouse", required=True, metavar="FOLDER")
    compact.set_defaults(handler=_compact)
    return parser
