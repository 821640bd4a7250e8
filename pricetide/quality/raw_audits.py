"""Raw table audits: duplicates, ingestion latency, rows skipped by incremental loads, and misparsed titles."""

from pyspark.sql import DataFrame

from pricetide.functions import clock, eval_each_once, aliased_columns
from pricetide.functions.listings import pack_quantity
from pricetide.ingest.batches import GATE_TIMEOUT_SECONDS
from pricetide.ingest.messages import EVENT_KEYS
from pricetide.operators.joins import skew_aware_join, materialize_unless_small
from pricetide.operators.ordered import running_max, with_running_aggregates_by_tick
from pricetide.operators.quantiles import with_quantiles


def deduplicate_events(raw: DataFrame) -> DataFrame:
    """Keep the earliest ingested row per event, adding its delivery count (``copies``) and ``last_consumed_at``."""
    events = raw.groupBy(*EVENT_KEYS).agg(
        *aliased_columns(
            first="min(struct(consumed_at, id, raw_data))",
            copies="count(*)",
            last_consumed_at="max(consumed_at)",
        )
    )
    return events.selectExpr("* EXCEPT (first)", "first.*")


def ingestion_latency_quantiles(
    raw: DataFrame, timeout_seconds: int = GATE_TIMEOUT_SECONDS
) -> DataFrame:
    """Compute exact quantiles of scrape-to-ingestion latency, in whole seconds, per ingestion date."""
    latency_micros = clock.micros_between("scraped_at", "consumed_at")
    latency_counts = raw.groupBy(
        *aliased_columns(
            landed_on=clock.day_of("consumed_at"),
            is_from_future="scraped_at > consumed_at",
            seconds=f"IF(scraped_at <= consumed_at, {latency_micros} DIV 1000000, NULL)",
        )
    ).count()
    quantiles = with_quantiles(
        latency_counts, ["landed_on"], "seconds", "count", median=50, p95=95
    )
    return quantiles.groupBy("landed_on").agg(
        *aliased_columns(
            events="sum(count)",
            untimed="sum(IF(is_from_future IS NULL, count, 0))",
            from_future="sum(IF(is_from_future, count, 0))",
            median_seconds="max(median)",
            p95_seconds="max(p95)",
            max_seconds="max(seconds)",
            over_timeout=f"sum(IF(seconds > {timeout_seconds:d}, count, 0))",
        )
    )


def find_rows_skipped_by_high_water_mark(raw: DataFrame) -> DataFrame:
    """Return rows that 15-minute incremental loads skip: ``scraped_at`` is null or not above the high-water mark."""
    events = raw.selectExpr(
        "id", "scraped_at", f"{clock.quarter_hour('consumed_at')} AS load_start"
    )
    loads = events.groupBy("load_start").agg(*aliased_columns(newest="max(scraped_at)"))
    high_water_marks = with_running_aggregates_by_tick(
        materialize_unless_small(loads), "load_start", mark=running_max("newest")
    ).filter("mark IS NOT NULL")
    joined = skew_aware_join(
        events,
        materialize_unless_small(high_water_marks.drop("newest")),
        ["load_start"],
        spread_by="id",
        how="inner",
    )
    reason_expr = "CASE WHEN scraped_at IS NULL THEN 'no_time' WHEN scraped_at = mark THEN 'tied' ELSE 'older' END"
    return joined.filter("scraped_at IS NULL OR scraped_at <= mark").selectExpr(
        "*", f"{reason_expr} AS reason"
    )


def find_misparsed_pack_sizes(raw: DataFrame) -> DataFrame:
    """Return the titles whose parsed pack size changes under whole-word matching, with their row counts."""
    titles = (
        raw.filter("product_name IS NOT NULL")
        .groupBy("product_name")
        .agg(*aliased_columns(events="count(*)"))
    )
    loose_expr = pack_quantity("product_name")
    strict_expr = pack_quantity("product_name", whole_words=True)
    parsed = titles.selectExpr(
        "product_name",
        eval_each_once(
            f"{loose_expr} AS loose_quantity", f"{strict_expr} AS strict_quantity"
        ),
        "events",
    )
    return parsed.filter("loose_quantity IS DISTINCT FROM strict_quantity")
