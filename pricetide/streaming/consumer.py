"""Consumer that ingests prices into the raw table, raises alerts, marks batches done and quarantines bad messages."""

import logging
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import localtimestamp

from pricetide import schemas
from pricetide.functions import aliased_columns
from pricetide.ingest.batches import build_control_rows
from pricetide.ingest.messages import (
    IS_VALID_DATA,
    EVENT_KEYS,
    IS_MARKER,
    parse_messages,
    rejected,
)
from pricetide.jobs import side_by_side
from pricetide.operators.joins import union_tables
from pricetide.sources.landing import BatchControl, RawTable
from pricetide.sources.scratch import cached
from pricetide.sources.tables import PRE_STREAM_EPOCH, EpochTable
from pricetide.streaming.alerts import (
    ALERT_THRESHOLD,
    HOT_DEALS,
    ALERT_FIELDS,
    hot_deals,
    is_hot_deal,
)
from pricetide.streaming.job import StreamJob

log = logging.getLogger(__name__)

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_ROWS_PER_SOURCE = 2**33


class Consumer(StreamJob):
    """Ingests messages without deduplication. A batch is marked done only once the rows before its marker are written."""

    def __init__(
        self, spark: SparkSession, folder: str, alert_threshold: int = ALERT_THRESHOLD
    ):
        super().__init__(spark, folder)
        self.alert_threshold = alert_threshold
        self.raw = RawTable(
            spark,
            f"{folder}/raw_price_events.parquet",
            f"{schemas.RAW_EVENTS}, msg_offset BIGINT",
        )
        self.control = BatchControl(spark, f"{folder}/batch_control.parquet")
        self.alerts = EpochTable(spark, f"{folder}/alerts", HOT_DEALS)
        self.quarantine = EpochTable(spark, f"{folder}/quarantine", schemas.QUARANTINE)

    def adopt(self, raw: DataFrame, control: DataFrame) -> None:
        """Bootstrap by copying a previous deployment's raw and control tables. Must be called before the first run."""
        if self.has_started():
            raise RuntimeError(f"the job in {self.folder} has already run")
        next_id = raw.selectExpr("coalesce(max(id), 0) + 1").first()[0]
        history = raw.selectExpr("*", "BIGINT(NULL) AS msg_offset")
        side_by_side(
            self.spark,
            lambda: self.raw.write_epoch(history, PRE_STREAM_EPOCH, next_id=next_id),
            lambda: self.control.replace(control),
        )

    def transform(self, messages: DataFrame) -> DataFrame:
        alert_struct = (
            f"struct({', '.join(f'message.{key}' for key in ALERT_FIELDS)}) AS message"
        )
        return parse_messages(messages).selectExpr(
            *messages.columns, "route", "reason", *EVENT_KEYS, alert_struct
        )

    def write(self, batch_df: DataFrame, epoch: int) -> None:
        # A micro-batch is a fixed list of files or offset ranges, so row indexes are stable if a partition is recomputed.
        position_columns = aliased_columns(
            source="spark_partition_id()",
            place=f"monotonically_increasing_id() % {_ROWS_PER_SOURCE}",
        )
        with cached(batch_df.select("*", *position_columns)) as parsed:
            count_exprs = {
                "messages": "count(*)",
                "prices": f"count_if({IS_VALID_DATA})",
                "alerts": f"count_if({is_hot_deal(self.alert_threshold)})",
                "markers": f"count_if({IS_MARKER})",
                "quarantined": "count(reason)",
            }
            partition_stats = sorted(
                parsed.groupBy("source").agg(*aliased_columns(**count_exprs)).collect()
            )
            totals = {
                name: sum(row[name] for row in partition_stats) for name in count_exprs
            }
            partition_sizes = {
                row["source"]: row["messages"] for row in partition_stats
            }
            accepted = self.admit(parsed, epoch)
            side_by_side(
                self.spark,
                lambda: self._land(
                    accepted.filter(IS_VALID_DATA), epoch, partition_sizes
                ),
                lambda: self.alerts.write_epoch(
                    hot_deals(accepted, self.alert_threshold), epoch
                ),
                lambda: self.quarantine.write_epoch(rejected(parsed), epoch),
            )
            if totals["markers"] or not self.control.exists():
                self.control.upsert(
                    build_control_rows(parsed).withColumn(
                        "completed_at", localtimestamp()
                    )
                )
        log.info("micro-batch %d: %s", epoch, totals)

    def admit(self, parsed: DataFrame, epoch: int) -> DataFrame:
        """Return the messages in a micro-batch that are eligible for ingestion and alerting."""
        return parsed

    def _land(
        self, prices: DataFrame, epoch: int, partition_sizes: dict[int, int]
    ) -> None:
        """Assign ids and write prices to the raw table. Every message consumes one id.

        Rows committed by an earlier attempt are left unchanged, since they may already be in use.
        """
        if self.raw.has_epoch(epoch):
            return
        *start_ids, next_id = accumulate(
            partition_sizes.values(), initial=self.raw.version().marks.get("next_id", 1)
        )
        map_args = (
            ", ".join(
                f"{partition_id}, {start_id}L"
                for partition_id, start_id in zip(partition_sizes, start_ids)
            )
            or "0, 0L"
        )
        id_expr = f"map({map_args})[source] + place AS id"
        raw_events = prices.selectExpr(
            "*", id_expr, "payload AS raw_data", "localtimestamp() AS consumed_at"
        )
        self.raw.write_epoch(raw_events, epoch, next_id=next_id)


class CatchUpConsumer(Consumer):
    """Deduplicating consumer for backlogs: ingests only new events and records duplicates in ``skipped``."""

    def __init__(
        self, spark: SparkSession, folder: str, alert_threshold: int = ALERT_THRESHOLD
    ):
        super().__init__(spark, folder, alert_threshold)
        self.skipped = EpochTable(
            spark, f"{folder}/skipped", "msg_offset BIGINT, batch_id STRING"
        )

    def admit(self, parsed: DataFrame, epoch: int) -> DataFrame:
        prices = parsed.filter(IS_VALID_DATA)
        existing = self.raw.scraped_alongside(prices, before_epoch=epoch)
        combined = union_tables(
            prices.selectExpr(*EVENT_KEYS, "msg_offset"),
            existing.selectExpr(*EVENT_KEYS),
        )
        events = combined.groupBy(*EVENT_KEYS).agg(
            *aliased_columns(
                stored="count_if(msg_offset IS NULL)", first="min(msg_offset)"
            )
        )
        new_offsets = events.filter("stored = 0").selectExpr("first AS msg_offset")
        self.skipped.write_epoch(
            prices.join(new_offsets, "msg_offset", "left_anti"), epoch
        )
        return parsed.join(self.skipped.read_epoch(epoch), "msg_offset", "left_anti")
