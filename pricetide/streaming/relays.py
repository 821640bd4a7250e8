"""Jobs that forward prices downstream, either deduplicated or buffered until their batch completes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from pricetide.functions import aliased_columns
from pricetide.ingest.messages import (
    EVENT_KEYS,
    IS_MARKER,
    IS_PRICE,
    parse_messages,
    parse_price_messages,
)
from pricetide.operators.joins import skew_aware_join
from pricetide.sources.partitions import partition_by_batch
from pricetide.sources.scratch import cached, materialize
from pricetide.sources.tables import EpochTable, Table
from pricetide.streaming.job import StreamJob


class FirstDeliveries(StreamJob):
    """Appends the first delivery of every event to ``output``, dropping duplicates no matter how late they arrive.

    ``dropDuplicates`` would keep an arbitrary duplicate within a micro-batch, so the job aggregates instead.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = (
            "msg_offset BIGINT, batch_id STRING, product_id STRING, product_name STRING, sale_price INT, "
            "scraped_at TIMESTAMP_NTZ"
        )
        self.output = EpochTable(spark, f"{folder}/output", schema)

    def transform(self, messages: DataFrame) -> DataFrame:
        # In a streaming query, now() is the micro-batch timestamp, which is stable across retries.
        deliveries = parse_price_messages(messages).selectExpr(
            "msg_offset", *EVENT_KEYS, "now() AS seen_in"
        )
        events = deliveries.groupBy(*EVENT_KEYS).agg(
            *aliased_columns(
                msg_offset="min(msg_offset)",
                first_seen_in="min(seen_in)",
                last_seen_in="max(seen_in)",
            )
        )
        return events.filter("first_seen_in = last_seen_in")

    def write(self, batch_df: DataFrame, epoch: int) -> None:
        self.output.write_epoch(batch_df, epoch)


class BatchRelease(StreamJob):
    """Appends a price to ``output`` once both it and its batch's EOF marker have arrived, in either order.

    Pending prices are buffered in a table rather than in per-batch state, which a single task would have to hold.
    They are removed from the buffer once emitted.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        price_schema = "msg_offset BIGINT, batch_id STRING, product_id STRING, sale_price INT, scraped_at TIMESTAMP_NTZ"
        self.periods = partition_by_batch(spark)
        self.held = Table(spark, f"{folder}/held", price_schema, [self.periods])
        self.markers = EpochTable(
            spark,
            f"{folder}/markers",
            "batch_id STRING, marker_offset BIGINT",
            [self.periods],
        )
        self.output = EpochTable(
            spark,
            f"{folder}/output",
            f"{price_schema}, marker_offset BIGINT, after_marker BOOLEAN",
        )

    def transform(self, messages: DataFrame) -> DataFrame:
        prices_and_markers = parse_messages(messages).filter(
            f"batch_id IS NOT NULL AND ({IS_MARKER} OR {IS_PRICE})"
        )
        return prices_and_markers.selectExpr(
            *self.held.columns, "route = 'eof' AS is_marker"
        )

    def write(self, batch_df: DataFrame, epoch: int) -> None:
        """Emit prices from completed batches and buffer the rest.

        ``held`` is written last, so an epoch committed to it has been fully processed.
        """
        if self.held.has_epoch(epoch):
            return
        incoming = materialize(batch_df)
        partition_filter = self.periods.touched_by(incoming)
        min_batch_id, max_batch_id = (
            lit(bound)
            for bound in incoming.selectExpr("min(batch_id)", "max(batch_id)").first()
        )
        existing_markers = self.markers.read_before(epoch, partition_filter).filter(
            col("batch_id").between(min_batch_id, max_batch_id)
        )
        incoming_markers = (
            incoming.filter("is_marker")
            .groupBy("batch_id")
            .agg(*aliased_columns(marker_offset="min(msg_offset)"))
        )
        self.markers.write_epoch(
            incoming_markers.join(existing_markers, "batch_id", "left_anti"), epoch
        )

        prices = (
            incoming.filter("NOT is_marker")
            .drop("is_marker")
            .union(self.held.read(partition_filter))
        )
        completed_batches = existing_markers.union(self.markers.read_epoch(epoch))
        with cached(
            skew_aware_join(
                prices, completed_batches, ["batch_id"], spread_by="msg_offset"
            )
        ) as joined:
            ready_prices = joined.filter("marker_offset IS NOT NULL")
            self.output.write_epoch(
                ready_prices.selectExpr(
                    "*", "msg_offset > marker_offset AS after_marker"
                ),
                epoch,
            )
            self.held.replace_partitions(
                partition_filter, joined.filter("marker_offset IS NULL"), epoch=epoch
            )
