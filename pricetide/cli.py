"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

import argparse
import importlib
import inspect
import json
import logging
import os
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pricetide.ingest import producer
from pricetide.ingest.batches import GATE_TIMEOUT_SECONDS, wait_for_batch
from pricetide.jobs import with_retries
from pricetide.plans.build import MODELS, WarehouseRun
from pricetide.plans.exchange import refresh_database
from pricetide.plans.flow import run_flow
from pricetide.quality.checks import ChecksFailed, require_passed, run_checks
from pricetide.quality.suite import build_warehouse_checks
from pricetide.semantic.filters import Filter
from pricetide.semantic.metrics import metric_query
from pricetide.semantic.model import validate_names
from pricetide.sources import files
from pricetide.sources.archive import Archive
from pricetide.sources.chat import ChatService
from pricetide.sources.database import Database
from pricetide.sources.scratch import cached
from pricetide.sources.tables import TARGET_FILE_BYTES
from pricetide.sources.topics import open_topic
from pricetide.sources.versions import list_old_versions, list_unreferenced_folders
from pricetide.streaming import alerts, live_tables, relays
from pricetide.streaming.consumer import CatchUpConsumer, Consumer
from pricetide.streaming.job import StreamJob
from pricetide.streaming.live_facts import LiveFacts
from pricetide.warehouse.facts import get_latest_corrections, build_price_snapshots
from pricetide.warehouse.staging import stage
from pricetide.warehouse.stored import FACT, Warehouse

log = logging.getLogger(__name__)

QUERY_PACKAGES = (
    "ingest",
    "streaming",
    "warehouse",
    "plans",
    "quality",
    "semantic",
    "analytics",
    "learning",
)
STREAM_JOBS = {
    "consumer": Consumer,
    "catch-up": CatchUpConsumer,
    "hot-deals": alerts.HotDealOutbox,
    "chat-alerts": alerts.AlertDelivery,
    "floor-alerts": alerts.NewFloorAlerts,
    "history-alerts": alerts.HistoryAlerts,
    "batch-status": live_tables.BatchStatus,
    "latest-prices": live_tables.LatestPrices,
    "quarter-hours": live_tables.QuarterHourPrices,
    "first-deliveries": relays.FirstDeliveries,
    "batch-release": relays.BatchRelease,
    "live-facts": LiveFacts,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 1 for a failed check or a batch timeout, 2 for invalid input."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("pricetide").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"pricetide {options.command}").getOrCreate()
    try:
        options.run(spark, options)
    except (ChecksFailed, TimeoutError) as error:
        log.error("%s", error)
        return 1
    except (ValueError, FileNotFoundError) as input_error:
        log.error("%s", input_error)
        return 2
    return 0


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Collect the public functions of each package's ``queries`` module. Each takes a session and an input folder."""
    modules = (
        importlib.import_module(f"pricetide.{package}.queries")
        for package in QUERY_PACKAGES
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _publish(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish search responses as messages, and report on every batch."""
    responses_df = Archive(spark, options.data).search_responses
    _write_or_show(
        producer.publish(
            responses_df, open_topic(spark, options.topic), options.batch_id
        ).report,
        options,
    )


def _replay(spark: SparkSession, options: argparse.Namespace) -> None:
    """Replay the raw table to a topic."""
    producer.replay(
        Archive(spark, options.data).raw_events, open_topic(spark, options.topic)
    )


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a streaming job continuously or until it has caught up."""
    job = _create_stream_job(spark, options)
    topic = open_topic(spark, options.topic, options.per_trigger)
    with_retries(
        lambda: job.run(topic, options.every), options.restarts, delay_seconds=5
    )


def _build(spark: SparkSession, options: argparse.Namespace) -> None:
    """Incrementally load completed batches into the warehouse, or run a full refresh from the raw table."""
    archive = Archive(spark, options.data)
    if options.wait_for:
        wait_for_batch(archive.control_table, options.wait_for, options.timeout)
    run = WarehouseRun(
        _create_warehouse(spark, options),
        archive.raw_table,
        None if options.full_refresh else archive.control_table,
        since=options.since,
        until=options.until,
        full_refresh=options.full_refresh,
        fact_columns=options.fact_columns,
        retry_delay_seconds=options.retry_delay,
    )
    run.build(options.select)


def _correct(spark: SparkSession, options: argparse.Namespace) -> None:
    """Upsert corrected raw rows into the fact table of a built warehouse."""
    warehouse = _require_built_warehouse(spark, options)
    corrections_df = stage(
        get_latest_corrections(Archive(spark, options.data).corrections)
    )
    warehouse.fact_table.upsert(
        build_price_snapshots(corrections_df, carry=options.fact_columns)
    )
    warehouse.register(FACT)


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compact small files in each daily partition of a consumer's raw table. Safe while the consumer is running."""
    raw_table = Archive(spark, options.data).raw_table
    if not raw_table.exists():
        raise FileNotFoundError(f"there is no raw table at {raw_table.path}")
    raw_table.compact(options.target_bytes)


def _leftovers(spark: SparkSession, options: argparse.Namespace) -> None:
    """List orphan folders in the tables of a warehouse or job. Delete them only while no job is running."""
    for table_path in (
        f"{options.folder}/{name}" for name in files.list_folder(spark, options.folder)
    ):
        for folder in (
            *list_unreferenced_folders(spark, table_path),
            *list_old_versions(spark, table_path),
        ):
            print(folder)


def _test(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run all data quality checks on a built warehouse, or output the failing rows of one check."""
    checks = build_warehouse_checks(
        Archive(spark, options.data).raw_events,
        _require_built_warehouse(spark, options),
        options.now,
    )
    if options.rows_of:
        validate_names("check", [options.rows_of], checks)
        _write_or_show(checks[options.rows_of].failing_rows, options)
        return
    with cached(run_checks(checks)) as report_df:
        _write_or_show(report_df, options)
        require_passed(report_df)


def _ask(spark: SparkSession, options: argparse.Namespace) -> None:
    """Query a built warehouse for measures grouped by dimensions."""
    filters = [
        Filter(member, operator, _parse_value(text))
        for member, operator, text in options.filter
    ]
    warehouse = _require_built_warehouse(spark, options)
    result_df = metric_query(
        warehouse,
        options.measures,
        options.by,
        filters,
        options.grain,
        options.order_by,
        options.limit,
    )
    _write_or_show(result_df, options)


def _flow(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish, consume and load in one run."""
    responses_df = Archive(spark, options.data).search_responses
    topic = open_topic(spark, options.topic)
    added_count = run_flow(
        responses_df,
        topic,
        Consumer(spark, options.folder),
        _create_warehouse(spark, options),
        options.batch_id,
    )
    log.info("the facts grew by %d", added_count)


def _sync_database(spark: SparkSession, options: argparse.Namespace) -> None:
    """Read the raw tables from a relational database, build the warehouse, and write the star schema back."""
    env_vars = {"user": "PRICETIDE_DB_USER", "password": "PRICETIDE_DB_PASSWORD"}
    credentials = {
        name: os.environ[env_var]
        for name, env_var in env_vars.items()
        if env_var in os.environ
    }
    refresh_database(
        Database(spark, options.url, credentials),
        Archive(spark, options.folder),
        _create_warehouse(spark, options),
    )


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a named query on a folder of input tables."""
    parameters = {name: _parse_value(text) for name, text in options.set}
    _write_or_show(
        discover_queries()[options.name](spark, options.data, **parameters), options
    )


def _create_stream_job(spark: SparkSession, options: argparse.Namespace) -> StreamJob:
    job_class = STREAM_JOBS[options.job]
    history = options.history and Archive(spark, options.history)
    if job_class is alerts.AlertDelivery:
        return job_class(spark, options.folder, ChatService.from_environment())
    if job_class is alerts.HistoryAlerts:
        if not history:
            raise ValueError("history-alerts needs --history")
        return job_class(spark, options.folder, history.raw_events)
    job = job_class(spark, options.folder)
    if history and not job.has_started():
        if isinstance(job, Consumer):
            job.adopt(history.raw_events, history.batch_control)
        elif isinstance(job, LiveFacts):
            job.adopt(history.raw_events)
    return job


def _create_warehouse(spark: SparkSession, options: argparse.Namespace) -> Warehouse:
    date_range = options.first_day, options.last_day
    return Warehouse(
        spark,
        options.warehouse,
        options.legacy,
        options.namespace,
        options.staging_namespace,
        date_range,
    )


def _require_built_warehouse(
    spark: SparkSession, options: argparse.Namespace
) -> Warehouse:
    warehouse = _create_warehouse(spark, options)
    warehouse.require_built()
    return warehouse


def _write_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.out:
        df.write.parquet(options.out)
    else:
        df.show(options.show, truncate=False)


def _parse_value(text: str):
    """Parse ``text`` as JSON, falling back to the raw string."""
    try:
        return json.loads(text)
    except json.JSONDecodeError:
        return text


def _build_parser() -> argparse.ArgumentParser:
    data, topic, warehouse, columns, output = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    data.add_argument(
        "--data",
        required=True,
        help="folder of input tables, or the folder of a consumer",
    )
    topic.add_argument(
        "--topic", required=True, help="kafka://host:port/name, or a folder"
    )
    warehouse.add_argument("--warehouse", required=True, help="folder of the warehouse")
    warehouse.add_argument(
        "--legacy", action="store_true", help="product variants and high-water loads"
    )
    warehouse.add_argument("--namespace", default="dwh")
    warehouse.add_argument("--staging-namespace", default="staging")
    warehouse.add_argument(
        "--first-day",
        type=date.fromisoformat,
        help="of the date dimension; later builds keep it",
    )
    warehouse.add_argument(
        "--last-day",
        type=date.fromisoformat,
        help="of the date dimension; later builds keep it",
    )
    columns.add_argument(
        "--fact-columns",
        nargs="+",
        default=[],
        help="further staged columns for the facts to carry",
    )
    output.add_argument(
        "--out",
        help="write the result to this new folder as Parquet instead of printing it",
    )
    output.add_argument("--show", type=int, default=20, help="rows to print")

    parser = argparse.ArgumentParser(
        prog="pricetide", description="Marketplace price tracking on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, *parent_parsers: argparse.ArgumentParser
    ) -> Callable:
        subparser = subparsers.add_parser(
            name,
            parents=parent_parsers,
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subparser.set_defaults(run=handler)
        return subparser.add_argument

    add_command("replay", _replay, data, topic)

    add_argument = add_command("publish", _publish, data, topic, output)
    add_argument("--batch-id", help="publish only this batch")

    add_argument = add_command("stream", _stream, topic)
    add_argument("job", choices=STREAM_JOBS)
    add_argument(
        "--folder",
        required=True,
        help="where the job keeps its tables and its progress",
    )
    add_argument(
        "--every",
        help="stay on, and look for messages at this interval, such as '1 second'",
    )
    add_argument(
        "--per-trigger",
        type=int,
        help="the most Kafka messages, or files, in one micro-batch",
    )
    add_argument(
        "--restarts",
        type=int,
        default=0,
        help="how often to start again after a failure, such as a lost broker",
    )
    add_argument(
        "--history",
        help="folder of input tables that the job starts from or compares with",
    )

    add_argument = add_command("build", _build, data, warehouse, columns)
    add_argument(
        "--full-refresh",
        action="store_true",
        help="replace everything, from all raw rows",
    )
    add_argument(
        "--select",
        nargs="+",
        choices=MODELS,
        default=MODELS,
        help="build only these models",
    )
    add_argument(
        "--since", help="besides what is new, load again what landed from this time on"
    )
    add_argument("--until", help="load only what became available before this time")
    add_argument(
        "--wait-for", metavar="BATCH_ID", help="first wait until this batch is done"
    )
    add_argument(
        "--timeout",
        type=float,
        default=GATE_TIMEOUT_SECONDS,
        help="seconds to wait for the batch",
    )
    add_argument(
        "--retry-delay",
        type=float,
        default=300,
        help="seconds before a failed model is tried again",
    )

    add_command("correct", _correct, data, warehouse, columns)

    add_argument = add_command("compact", _compact, data)
    add_argument(
        "--target-bytes",
        type=int,
        default=TARGET_FILE_BYTES,
        help="the size of a merged file",
    )

    add_argument = add_command("leftovers", _leftovers)
    add_argument("folder", help="folder of a warehouse or of a streaming job")

    add_argument = add_command("test", _test, data, warehouse, output)
    add_argument("--now", help="the time after which scrapes lie in the future")
    add_argument(
        "--rows-of", metavar="CHECK", help="give the failing rows of this check"
    )

    add_argument = add_command("ask", _ask, warehouse, output)
    add_argument("--measures", nargs="+", default=[])
    add_argument("--by", nargs="+", default=[], metavar="DIMENSION")
    add_argument(
        "--filter",
        nargs=3,
        action="append",
        default=[],
        metavar=("MEMBER", "OPERATOR", "VALUE"),
    )
    add_argument("--grain", help="hour, day, week, month, quarter or year")
    add_argument(
        "--order-by",
        action="append",
        default=[],
        help="a member; --order-by=-count sorts downwards",
    )
    add_argument("--limit", type=int)

    add_argument = add_command("flow", _flow, data, topic, warehouse)
    add_argument("--folder", required=True, help="folder of the consumer")
    add_argument("--batch-id", help="publish only this batch")

    add_argument = add_command("sync-database", _sync_database, warehouse)
    add_argument("--url", required=True, help="JDBC address")
    add_argument(
        "--folder", required=True, help="where the copy of the raw tables is kept"
    )

    add_argument = add_command("query", _query, data, output)
    add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="NAME",
        help="one of %(choices)s",
    )
    add_argument(
        "--set", nargs=2, action="append", default=[], metavar=("PARAMETER", "VALUE")
    )
    return parser
