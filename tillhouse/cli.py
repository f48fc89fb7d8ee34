"""The command line: ``python -m tillhouse <command>``, or ``__main__.py`` under ``spark-submit``.

The exit code is 0 on success, 1 if the data or a statement did not pass, and 2 if the command could not
be carried out, so that any scheduler can act on it.
"""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date
from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.ask.answers import execute_if_approved, create_guard
from tillhouse.ask.catalog import SchemaDescription
from tillhouse.ask.drafting import generate_sql
from tillhouse.ask.guard import DEFAULT_MAX_ROWS
from tillhouse.dashboard.panels import load_page
from tillhouse.dashboard.selection import FILTERS, Selection
from tillhouse.errors import SPARK_ERRORS, MissingTableError, TillhouseError
from tillhouse.models.star import StoredStar, make_bronze_reader
from tillhouse.operators.frames import create_local_dataframe
from tillhouse.plans.build import (
    DEFAULT_RETRIES,
    MODEL_LAYERS,
    build_warehouse,
    refresh_warehouse,
)
from tillhouse.plans.report import BuildReport
from tillhouse.plans.runs import Run, load_latest_state
from tillhouse.quality.report import CHECK_RESULTS_TABLE, check_warehouse
from tillhouse.registry import jobs, parse_arguments
from tillhouse.session import create_session
from tillhouse.sources.catalog import publish
from tillhouse.sources.database import DatabaseSettings, DatabaseSource
from tillhouse.sources.ingest import Source, ingest
from tillhouse.sources.inputs import InputFolder
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.customers import CustomerLifetimes
from tillhouse.streaming.landing import follow
from tillhouse.streaming.monitoring import QualityWindows
from tillhouse.streaming.sales import BronzeAppend, DailySales, FactUpsert

SUCCESS, NOT_PASSED, ERROR = 0, 1, 2

STREAMS = {
    "bronze": BronzeAppend,
    "fact": FactUpsert,
    "daily-sales": DailySales,
    "customer-lifetime": CustomerLifetimes,
    "quality-windows": QualityWindows,
}

_MAX_DISPLAY_ROWS = 100

type Command = Callable[[SparkSession, argparse.Namespace], bool]


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    options = _parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    try:
        return SUCCESS if options.command(create_session(), options) else NOT_PASSED
    except TillhouseError as error:
        print(f"error: {error}", file=sys.stderr)
        return ERROR
    except SPARK_ERRORS:
        logging.getLogger(__name__).exception("A Spark job failed")
        return ERROR


def _ingest(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Replace the bronze tables with a snapshot of the source."""
    source = _create_source(spark, options)
    warehouse = Warehouse(spark, options.warehouse)
    with Run(warehouse, tables=[]):
        print(f"Loaded {ingest(source, warehouse)}")
    return True


def _refresh(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Load the source, then build and check every model: the daily job."""
    warehouse = Warehouse(spark, options.warehouse)
    return _finish_build(
        refresh_warehouse(
            _create_source(spark, options), warehouse, **_run_options(options)
        ),
        options,
    )


def _build(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Build and check the models from existing bronze tables."""
    read_bronze = make_bronze_reader(spark, options.bronze or options.warehouse)
    warehouse = Warehouse(spark, options.warehouse)
    return _finish_build(
        build_warehouse(
            read_bronze, warehouse, options.select, **_run_options(options)
        ),
        options,
    )


def _test(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Run every data check on the stored models."""
    warehouse = Warehouse(spark, options.warehouse)
    verdicts = check_warehouse(warehouse)
    _show(verdicts.orderBy("model"))
    _show(
        warehouse.read(CHECK_RESULTS_TABLE)
        .filter(F.col("failures") > 0)
        .orderBy("model", "column_name")
    )
    return verdicts.first().run_ok


def _status(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Show how far the last build got with each table."""
    warehouse = Warehouse(spark, options.warehouse)
    state = load_latest_state(warehouse)
    if state is None:
        raise MissingTableError(f"No build has run in {warehouse.path}")
    return _show_report(BuildReport(warehouse, state.tables))


def _dashboard(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Show the six dashboard panels for one selection."""
    selection = Selection(
        options.start, options.end, options.category, options.market, options.segment
    )
    for name, rows in load_page(
        StoredStar(Warehouse(spark, options.warehouse)), selection
    ).items():
        print(name)
        _show(rows)
    return True


def _schema(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Describe the tables that ad-hoc SQL may read."""
    print(SchemaDescription(Warehouse(spark, options.warehouse)).to_text())
    return True


def _ask(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Draft SQL for a business question, check it, and run it once it is approved."""
    model = resolve_name(options.model) if options.model else None
    draft = generate_sql(
        create_local_dataframe(spark, [(options.question,)], "question string"),
        options.warehouse,
        model,
    ).first()
    print(
        *filter(
            None, [draft.generated_sql, draft.explanation, *(draft.assumptions or [])]
        ),
        sep="\n",
    )
    return _approve_and_run(spark, draft.generated_sql, options)


def _sql(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Check a statement, and run it read-only once it is approved."""
    return _approve_and_run(spark, options.statement, options)


def _stream(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Keep a table current from bronze files as they land."""
    warehouse = Warehouse(spark, options.warehouse)
    job = STREAMS[options.name](
        warehouse, make_bronze_reader(spark, options.inputs or options.warehouse)
    )
    follow(
        job,
        options.landing,
        (warehouse.root / "_checkpoints" / options.name).path,
        options.every,
    )
    return True


def _run(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Run one job or report, and show its first rows or write all of them."""
    job = jobs()[options.job]
    result = job(
        spark, options.location, **parse_arguments(job, dict(options.settings))
    )
    if options.output:
        result.write.parquet(options.output)
    else:
        _show(result)
    return True


def _compact(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Rewrite a table into one folder, after appends, merges or backfills."""
    Warehouse(spark, options.warehouse).table(options.table).compact()
    return True


def _unused(spark: SparkSession, options: argparse.Namespace) -> bool:
    """List the data folders that no recent table version needs. Nothing is deleted."""
    warehouse = Warehouse(spark, options.warehouse)
    for name in warehouse.table_names():
        for folder in warehouse.table(name).unused_folders(options.keep_versions):
            print(folder)
    return True


def _create_source(spark: SparkSession, options: argparse.Namespace) -> Source:
    if options.source:
        return InputFolder(spark, options.source)
    return DatabaseSource(spark, DatabaseSettings.from_environment())


def _run_options(options: argparse.Namespace) -> dict[str, int | bool]:
    return {
        "retries": options.retries,
        "resume": options.resume,
        "take_over": options.take_over,
    }


def _finish_build(report: BuildReport, options: argparse.Namespace) -> bool:
    if options.publish:
        publish(report.warehouse, report.stored_tables)
    return _show_report(report)


def _show_report(report: BuildReport) -> bool:
    in_build_order = F.array_position(F.lit(list(report.tables)), F.col("table_name"))
    _show(
        report.to_frame()
        .orderBy(in_build_order)
        .select("table_name", "status", "row_count", "attempts", "problem")
    )
    return report.succeeded


def _approve_and_run(
    spark: SparkSession, statement: str | None, options: argparse.Namespace
) -> bool:
    guard = create_guard(Warehouse(spark, options.warehouse), options.max_rows)
    needs_reply = guard.judge(statement).accepted and not options.yes
    result = execute_if_approved(
        guard, statement, _prompt_user("Run it? [y/N] ") if needs_reply else "yes"
    )
    if result.status != "executed":
        print(": ".join(filter(None, [result.status, result.problem])), file=sys.stderr)
        return False
    for row in (result.columns, *result.rows):
        print(*("NULL" if value is None else value for value in row), sep="\t")
    return True


def _prompt_user(prompt: str) -> str:
    try:
        return input(prompt)
    except EOFError:
        return ""


def _show(rows: DataFrame) -> None:
    rows.show(_MAX_DISPLAY_ROWS, truncate=100)


def _positive(text: str) -> int:
    if int(text) < 1:
        raise argparse.ArgumentTypeError("must be at least 1")
    return int(text)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillhouse", description="A retail analytics warehouse on Apache Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Command, on_warehouse: bool = True) -> argparse.ArgumentParser:
        added = commands.add_parser(
            command.__name__.lstrip("_"),
            help=command.__doc__,
            description=command.__doc__,
        )
        added.set_defaults(command=command)
        if on_warehouse:
            added.add_argument("warehouse", help="the warehouse's folder")
        return added

    load = add(_ingest)
    refresh = add(_refresh)
    build = add(_build)
    for each in (load, refresh):
        each.add_argument(
            "--source",
            help="a folder of source tables (default: the database in TILLHOUSE_DB_*)",
        )
    build.add_argument(
        "--bronze", help="a folder of bronze tables (default: those of the warehouse)"
    )
    build.add_argument(
        "--select",
        nargs="+",
        default=MODEL_LAYERS,
        help="layers or models (default: silver gold)",
    )
    for each in (refresh, build):
        each.add_argument(
            "--retries",
            type=int,
            default=DEFAULT_RETRIES,
            help="further attempts at a broken write",
        )
        each.add_argument(
            "--resume",
            action="store_true",
            help="do only what the last run left unfinished",
        )
        each.add_argument(
            "--take-over",
            action="store_true",
            help="start although the last run never ended",
        )
        each.add_argument(
            "--publish",
            action="store_true",
            help="point the SQL catalog at the new tables",
        )

    add(_test)
    add(_status)

    dashboard = add(_dashboard)
    for name in ("start", "end"):
        dashboard.add_argument(
            f"--{name}",
            type=date.fromisoformat,
            metavar="YYYY-MM-DD",
            help="this day is included",
        )
    for name in FILTERS:
        dashboard.add_argument(f"--{name}")

    add(_schema)
    ask, sql = add(_ask), add(_sql)
    ask.add_argument("question")
    ask.add_argument(
        "--model",
        metavar="MODULE:FUNCTION",
        help="a language model, as a function from prompt to reply",
    )
    sql.add_argument("statement")
    for each in (ask, sql):
        each.add_argument(
            "--yes", action="store_true", help="approve without being asked"
        )
        each.add_argument("--max-rows", type=_positive, default=DEFAULT_MAX_ROWS)

    stream = add(_stream)
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--landing",
        required=True,
        help="a folder with one subfolder per streamed bronze table",
    )
    stream.add_argument(
        "--inputs",
        help="a folder with the tables that are not streamed (default: the warehouse)",
    )
    stream.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, and look for files this often: '5 minutes'",
    )

    run = add(_run, on_warehouse=False)
    run.add_argument("job", choices=jobs(), metavar="job", help="one of: %(choices)s")
    run.add_argument("location", help="a warehouse, or a folder of input tables")
    run.add_argument(
        "--set",
        nargs=2,
        action="append",
        default=[],
        dest="settings",
        metavar=("NAME", "VALUE"),
        help="a parameter of the job, such as destination or first_month",
    )
    run.add_argument("--output", help="a new folder to write the result to, as Parquet")

    add(_compact).add_argument("table")
    add(_unused).add_argument("--keep-versions", type=_positive, default=2)
    return parser
