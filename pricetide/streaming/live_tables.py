"""Tables maintained by streaming aggregations.

Spark partially aggregates each micro-batch on the map side, so a hot key reaches the state store as one row per task.
Updated rows contain cumulative totals, so writes are idempotent.
"""

from pyspark.sql import DataFrame, SparkSession

from pricetide.functions import clock, aliased_columns
from pricetide.ingest.batches import GATE_TIMEOUT_SECONDS
from pricetide.ingest.messages import parse_messages, parse_price_messages
from pricetide.sources.partitions import (
    Partitioning,
    partition_by_batch,
    partition_by_hash,
    partition_by_time,
)
from pricetide.sources.tables import KeyedTable
from pricetide.streaming.alerts import ALERT_THRESHOLD
from pricetide.streaming.job import StreamJob


class LiveTable(StreamJob):
    """Upserts the changed rows of an aggregation into ``table``."""

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        key: list[str],
        partitioning: Partitioning,
    ):
        super().__init__(spark, folder)
        self.table = KeyedTable(spark, f"{folder}/table", schema, key, partitioning)

    def write(self, batch_df: DataFrame, epoch: int) -> None:
        self.table.upsert(batch_df)

    def read(self) -> DataFrame:
        return self.table.read()


class BatchStatus(LiveTable):
    """Tracks message counts per batch. Messages without a batch share a null id, so they still advance stream time."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        timeout_seconds: int = GATE_TIMEOUT_SECONDS,
    ):
        schema = (
            "batch_id STRING, data_messages BIGINT, markers BIGINT, "
            "first_received_at TIMESTAMP_NTZ, last_received_at TIMESTAMP_NTZ"
        )
        super().__init__(spark, folder, schema, ["batch_id"], partition_by_batch(spark))
        self.timeout_seconds = timeout_seconds

    def transform(self, messages: DataFrame) -> DataFrame:
        by_batch = parse_messages(messages).groupBy(
            *aliased_columns(batch_id="IF(route IN ('data', 'eof'), batch_id, NULL)")
        )
        return by_batch.agg(
            *aliased_columns(
                data_messages="count_if(route = 'data')",
                markers="count_if(route = 'eof')",
                first_received_at="min(received_at)",
                last_received_at="max(received_at)",
            )
        )

    def read(self) -> DataFrame:
        """Return batches with ``status``, computed on read because a batch can go 'STALE' without receiving a message."""
        batches = self.table.read()
        with_stream_time = batches.withColumn(
            "stream_time",
            self.table.read().selectExpr("max(last_received_at)").scalar(),
        )
        status_expr = f"""
            CASE WHEN markers > 0 THEN 'DONE'
                 WHEN stream_time > first_received_at + INTERVAL {self.timeout_seconds:d} SECONDS THEN 'STALE'
                 ELSE 'OPEN' END"""
        return with_stream_time.filter("batch_id IS NOT NULL").selectExpr(
            *batches.columns, f"{status_expr} AS status"
        )


class LatestPrices(LiveTable):
    """Tracks each product's latest scraped price, ignoring messages whose scrape time is after the broker timestamp."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = (
            "product_id STRING, msg_offset BIGINT, product_name STRING, sale_price INT, scraped_at TIMESTAMP_NTZ, "
            "messages BIGINT"
        )
        super().__init__(
            spark,
            folder,
            schema,
            ["product_id"],
            partition_by_hash(spark, "product_id"),
        )

    def transform(self, messages: DataFrame) -> DataFrame:
        by_product = (
            parse_price_messages(messages)
            .filter("scraped_at <= received_at")
            .groupBy("product_id")
        )
        latest_expr = "max(struct(scraped_at, msg_offset, product_name, sale_price))"
        return by_product.agg(
            *aliased_columns(latest=latest_expr, messages="count(*)")
        ).selectExpr("product_id", "latest.*", "messages")


class QuarterHourPrices(LiveTable):
    """Tracks price statistics per brand in 15-minute tumbling windows of scrape time."""

    def __init__(
        self, spark: SparkSession, folder: str, alert_threshold: int = ALERT_THRESHOLD
    ):
        schema = (
            "window_start TIMESTAMP_NTZ, brand STRING, snapshots BIGINT, hot_prices BIGINT, min_sale_price INT, "
            "max_sale_price INT, average_sale_price DOUBLE"
        )
        super().__init__(
            spark,
            folder,
            schema,
            ["window_start", "brand"],
            partition_by_time(spark, "window_start"),
        )
        self.hot_below = alert_threshold

    def transform(self, messages: DataFrame) -> DataFrame:
        by_window = parse_price_messages(messages).groupBy(
            *aliased_columns(window_start=clock.quarter_hour("scraped_at")), "brand"
        )
        return by_window.agg(
            *aliased_columns(
                snapshots="count(*)",
                hot_prices=f"count_if(sale_price < {self.hot_below:d})",
                min_sale_price="min(sale_price)",
                max_sale_price="max(sale_price)",
                average_sale_price="avg(sale_price)",
            )
        )
