"""Queries that run a streaming job over all available messages in an input folder's topic.

Each job writes to scratch space, and the results are read back from its output tables.
"""

from pyspark.sql import DataFrame, SparkSession

from pricetide.functions import aliased_columns
from pricetide.ingest.batches import IS_DONE
from pricetide.ingest.messages import EVENT_KEYS
from pricetide.operators.joins import skew_aware_join, union_tables
from pricetide.sources.archive import Archive
from pricetide.sources.chat import ChatService
from pricetide.sources.scratch import scratch_path
from pricetide.streaming.alerts import (
    ALERT_THRESHOLD,
    AlertDelivery,
    HistoryAlerts,
    HotDealOutbox,
    NewFloorAlerts,
)
from pricetide.streaming.consumer import CatchUpConsumer, Consumer
from pricetide.streaming.live_facts import LiveFacts
from pricetide.streaming.live_tables import BatchStatus, LatestPrices, QuarterHourPrices
from pricetide.streaming.relays import BatchRelease, FirstDeliveries


def consume_price_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Consume the topic into empty tables and return the ingested rows with ``alerted`` and ``batch_done`` flags."""
    consumer = Consumer(spark, scratch_path(spark, "consumer"))
    consumer.run(Archive(spark, folder).topic)
    alerts = consumer.alerts.read().selectExpr("msg_offset", "true AS hot")
    flagged_events = consumer.raw.read().join(alerts, "msg_offset", "left")
    return skew_aware_join(
        flagged_events, consumer.control.read(), ["batch_id"], spread_by="msg_offset"
    ).selectExpr(
        "msg_offset",
        *EVENT_KEYS,
        "hot IS NOT NULL AS alerted",
        f"coalesce({IS_DONE}, false) AS batch_done",
    )


def backlog_catch_up(spark: SparkSession, folder: str) -> DataFrame:
    """Consume the topic into copies of the raw and control tables, and count added and skipped rows per batch."""
    archive = Archive(spark, folder)
    consumer = CatchUpConsumer(spark, scratch_path(spark, "consumer"))
    consumer.adopt(archive.raw_events, archive.batch_control)
    consumer.run(archive.topic)
    combined = union_tables(
        consumer.raw.read().selectExpr("batch_id", "msg_offset IS NULL AS was_stored"),
        consumer.skipped.read().selectExpr("batch_id", "true AS was_skipped"),
        consumer.control.read(),
    )
    count_aggs = aliased_columns(
        rows_before="count_if(was_stored)",
        rows_added="count_if(NOT was_stored)",
        rows_skipped="count(was_skipped)",
    )
    return combined.groupBy("batch_id").agg(
        *count_aggs, *aliased_columns(status="max(status)")
    )


def hot_deal_alert_texts(
    spark: SparkSession, folder: str, threshold: int = ALERT_THRESHOLD
) -> DataFrame:
    """Return the notification text for every price below the threshold."""
    job = HotDealOutbox(spark, scratch_path(spark, "hot-deals"), threshold)
    job.run(Archive(spark, folder).topic)
    return job.outbox.read()


def alert_delivery(
    spark: SparkSession, folder: str, chat: ChatService | None = None
) -> DataFrame:
    """Send every notification and return the delivery results. Without a chat service, all are skipped."""
    job = AlertDelivery(spark, scratch_path(spark, "deliveries"), chat or ChatService())
    job.run(Archive(spark, folder).topic)
    return job.deliveries.read()


def stream_new_floor_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return prices below the lowest previously streamed for their product and month."""
    job = NewFloorAlerts(spark, scratch_path(spark, "new-floors"))
    job.run(Archive(spark, folder).topic)
    return job.alerts.read()


def stream_alerts_against_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return prices below their product's historical minimum."""
    archive = Archive(spark, folder)
    job = HistoryAlerts(
        spark, scratch_path(spark, "history-alerts"), archive.raw_events
    )
    job.run(archive.topic)
    return job.alerts.read()


def stream_batch_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return each batch's message counts and status (open, done or stale)."""
    job = BatchStatus(spark, scratch_path(spark, "batch-status"))
    job.run(Archive(spark, folder).topic)
    return job.read()


def stream_latest_price(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest price for each product."""
    job = LatestPrices(spark, scratch_path(spark, "latest-prices"))
    job.run(Archive(spark, folder).topic)
    return job.read()


def stream_quarter_hour_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Return price statistics per brand and 15-minute window."""
    job = QuarterHourPrices(spark, scratch_path(spark, "quarter-hours"))
    job.run(Archive(spark, folder).topic)
    return job.read()


def stream_drop_redeliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate price events, keeping the first delivery of each."""
    job = FirstDeliveries(spark, scratch_path(spark, "first-deliveries"))
    job.run(Archive(spark, folder).topic)
    return job.output.read()


def stream_release_closed_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Return prices whose batch has been closed by an EOF marker."""
    job = BatchRelease(spark, scratch_path(spark, "released"))
    job.run(Archive(spark, folder).topic)
    return job.output.read()


def stream_monthly_deals(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the topic into a fact table bootstrapped from raw events, and count current and revoked deals."""
    archive = Archive(spark, folder)
    job = LiveFacts(spark, scratch_path(spark, "live-facts"))
    job.adopt(archive.raw_events)
    job.run(archive.topic)
    return job.monthly_deals()
