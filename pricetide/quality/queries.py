"""Data quality checks and audits over a folder of input tables. Any writes go to scratch storage."""

from pyspark.sql import DataFrame, SparkSession

from pricetide import schemas
from pricetide.functions.clock import TimestampLike, timestamp_literal, month_of
from pricetide.ingest.batches import GATE_TIMEOUT_SECONDS
from pricetide.quality import batch_audits, raw_audits, suite
from pricetide.quality.json_profile import profile_json_keys
from pricetide.sources.archive import EXPORTED_AT, SECOND_LOAD, Archive
from pricetide.sources.scratch import scratch_path
from pricetide.sources.tables import Table
from pricetide.warehouse.facts import is_above_high_water_mark, build_price_snapshots
from pricetide.warehouse.staging import stage
from pricetide.warehouse.star import LiveStar


def check_row_rules(
    spark: SparkSession, folder: str, now: TimestampLike = EXPORTED_AT
) -> DataFrame:
    """Return the raw events that violate a row-level validation rule."""
    return suite.find_row_rule_violations(stage(Archive(spark, folder).raw_events), now)


def check_product_key_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Return the products whose key would be duplicated in a dimension with one row per variant."""
    return suite.find_ambiguous_products(stage(Archive(spark, folder).raw_events))


def check_fact_references(
    spark: SparkSession, folder: str, products_built_at: TimestampLike = SECOND_LOAD
) -> DataFrame:
    """Return fact foreign keys missing from the date, time or product dimension (as of ``products_built_at``)."""
    archive = Archive(spark, folder)
    star = LiveStar(archive.raw_events)
    products = archive.raw_before(products_built_at).selectExpr(
        "product_id AS product_key"
    )
    return suite.find_missing_dimension_keys(
        star.snapshots, products, star.dates, star.minutes
    )


def check_lowest_flag(
    spark: SparkSession, folder: str, second_load: TimestampLike = SECOND_LOAD
) -> DataFrame:
    """Return the facts with a stale deal flag after two incremental loads using a high-water mark."""
    archive = Archive(spark, folder)
    load_number_expr = (
        f"IF(consumed_at < {timestamp_literal(second_load)}, 1, 2) AS load_number"
    )
    snapshots = build_price_snapshots(
        stage(archive.raw_events), carry=[load_number_expr]
    )
    loaded = snapshots.filter(
        f"load_number = 1 OR {is_above_high_water_mark(archive.raw_before(second_load))}"
    )
    return suite.find_stale_deals_across_loads(loaded).selectExpr(
        "event_id AS id",
        "product_key AS product_id",
        f"{month_of('scraped_at')} AS month",
        "load_number",
        "sale_price",
        "month_floor AS real_min_price",
    )


def drop_redelivered_events(spark: SparkSession, folder: str) -> DataFrame:
    """Write a deduplicated copy of the raw table and return each event with its delivery count."""
    schema = f"{schemas.RAW_EVENTS}, copies BIGINT, last_consumed_at TIMESTAMP_NTZ"
    deduplicated_table = Table(spark, scratch_path(spark, "cleaned-raw"), schema)
    deduplicated_table.replace(
        raw_audits.deduplicate_events(Archive(spark, folder).raw_events)
    )
    return deduplicated_table.read().drop("raw_data")


def landing_delay_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily ingestion latency statistics for the raw table."""
    return raw_audits.ingestion_latency_quantiles(Archive(spark, folder).raw_events)


def high_water_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw rows skipped by incremental loads that use a high-water mark."""
    return raw_audits.find_rows_skipped_by_high_water_mark(
        Archive(spark, folder).raw_events
    )


def raw_data_key_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the raw JSON keys and their types by month."""
    return profile_json_keys(Archive(spark, folder).raw_events)


def pack_quantity_misreads(spark: SparkSession, folder: str) -> DataFrame:
    """Return the titles whose pack size was parsed from a partial-word match."""
    return raw_audits.find_misparsed_pack_sizes(Archive(spark, folder).raw_events)


def batch_gate_outcomes(
    spark: SparkSession, folder: str, timeout_seconds: int = GATE_TIMEOUT_SECONDS
) -> DataFrame:
    """Report whether each batch's completion marker arrived within the timeout."""
    archive = Archive(spark, folder)
    return batch_audits.audit_batch_timeouts(
        archive.scrape_runs, archive.batch_control, timeout_seconds
    )


def batch_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile sent and ingested counts for each batch."""
    archive = Archive(spark, folder)
    return batch_audits.reconcile_batch_counts(
        archive.scrape_runs, archive.raw_events, archive.batch_control
    )


def schedule_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return the intervals in which no scheduled batch completed."""
    archive = Archive(spark, folder)
    return batch_audits.find_schedule_gaps(archive.scrape_runs, archive.batch_control)
