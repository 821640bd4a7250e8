"""Alerts for streamed prices below a fixed threshold, the monthly minimum or the historical minimum."""

from pyspark.sql import DataFrame, SparkSession

from pricetide.functions import clock, aliased_columns, quoted
from pricetide.functions.json_values import default_if_absent
from pricetide.functions.listings import NO_BRAND
from pricetide.functions.prices import percent_change
from pricetide.ingest.messages import (
    message_field_text,
    parse_messages,
    parse_price_messages,
)
from pricetide.operators.joins import skew_aware_join, union_tables
from pricetide.operators.ordered import running_min, with_running_aggregates
from pricetide.sources.chat import DELIVERIES, ChatService
from pricetide.sources.partitions import Partitioning
from pricetide.sources.scratch import cached, materialize
from pricetide.sources.tables import EpochTable, KeyedTable
from pricetide.streaming.job import StreamJob

ALERT_THRESHOLD = 300_000
# Number of alerts each task sends before the delivery results are recorded.
ALERTS_PER_SENDER = 50
# Subscriber notification template, and the placeholders for a missing link and a JSON null.
ALERT_TEMPLATE = "🚨 DEAL HOT: %s\n🔖 Brand: %s\n💰 Giá: %sđ\n🔗 Link: %s\n⏰ Lúc: %s"
NO_LINK = "No Link"
NULL_TEXT = "None"

# Message fields included in the notification.
ALERT_FIELDS = ("product_name", "brand", "product_link", "scraped_at")
HOT_DEALS = "msg_offset BIGINT, sale_price INT, message STRING"

_PRICE_SCHEMA = (
    "msg_offset BIGINT, product_id STRING, scraped_at TIMESTAMP_NTZ, sale_price INT"
)
_IS_VALID_PRICE = "product_id != '' AND sale_price > 0"


def is_hot_deal(threshold: int = ALERT_THRESHOLD) -> str:
    """Return a SQL predicate for parsed messages with a product name, a scrape time and a price below the threshold."""
    is_complete = "message.product_name IS NOT NULL AND message.scraped_at IS NOT NULL"
    return f"route = 'data' AND sale_price < {threshold:d} AND {is_complete}"


def hot_deals(parsed: DataFrame, threshold: int = ALERT_THRESHOLD) -> DataFrame:
    """Build ``HOT_DEALS`` rows from the hot deals in parsed messages. Redeliveries produce duplicate alerts."""

    def format_field(key: str) -> str:
        return f"coalesce({message_field_text(key)}, '{NULL_TEXT}')"

    template_args = (
        format_field("product_name"),
        default_if_absent("message.brand", format_field("brand"), NO_BRAND),
        "format_number(sale_price, 0)",
        default_if_absent(
            "message.product_link", format_field("product_link"), NO_LINK
        ),
        format_field("scraped_at"),
    )
    message_expr = (
        f"format_string({quoted(ALERT_TEMPLATE)}, {', '.join(template_args)})"
    )
    return parsed.filter(is_hot_deal(threshold)).selectExpr(
        "msg_offset", "sale_price", f"{message_expr} AS message"
    )


class HotDealOutbox(StreamJob):
    """Appends a notification to ``outbox`` for every hot deal."""

    def __init__(
        self, spark: SparkSession, folder: str, threshold: int = ALERT_THRESHOLD
    ):
        super().__init__(spark, folder)
        self.threshold = threshold
        self.outbox = EpochTable(spark, f"{folder}/outbox", HOT_DEALS)

    def transform(self, messages: DataFrame) -> DataFrame:
        return hot_deals(parse_messages(messages), self.threshold)

    def write(self, batch_df: DataFrame, epoch: int) -> None:
        self.outbox.write_epoch(batch_df, epoch)


class AlertDelivery(StreamJob):
    """Sends a chat notification for every hot deal and records the result in ``deliveries``.

    It reads the topic independently of the consumer, so a slow or failing chat service cannot block ingestion.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        chat: ChatService,
        threshold: int = ALERT_THRESHOLD,
    ):
        super().__init__(spark, folder)
        self.chat = chat
        self.threshold = threshold
        self.deliveries = EpochTable(spark, f"{folder}/deliveries", DELIVERIES)

    def transform(self, messages: DataFrame) -> DataFrame:
        return hot_deals(parse_messages(messages), self.threshold)

    def write(self, batch_df: DataFrame, epoch: int) -> None:
        """Send alerts in chunks, oldest first. Each chunk is committed, so a retry resends at most one chunk."""
        if not self.chat.token:
            if not self.deliveries.has_epoch(epoch):
                self.deliveries.write_epoch(
                    self.chat.deliver(self._unsent(batch_df, epoch)), epoch
                )
            return
        alerts = materialize(batch_df)
        while not self.deliveries.has_epoch(epoch):
            chunk = (
                self._unsent(alerts, epoch)
                .orderBy("msg_offset")
                .limit(self.chat.senders * ALERTS_PER_SENDER)
            )
            last_offset = chunk.selectExpr("max(msg_offset)").first()[0]
            if last_offset is None:
                break
            self.deliveries.append(
                self.chat.deliver(chunk), last_sent=[epoch, last_offset]
            )
            self.deliveries.tidy()

    def _unsent(self, alerts: DataFrame, epoch: int) -> DataFrame:
        last_epoch, last_offset = self.deliveries.version().marks.get(
            "last_sent", [None, None]
        )
        return (
            alerts.filter(f"msg_offset > {last_offset}L")
            if last_epoch == epoch
            else alerts
        )


class NewFloorAlerts(StreamJob):
    """Alerts when a price drops below the lowest streamed so far for its product and scrape month."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.alerts = EpochTable(
            spark, f"{folder}/alerts", f"{_PRICE_SCHEMA}, previous_floor INT"
        )
        min_price_schema = "product_id STRING, month_key INT, sale_price INT"
        by_month = Partitioning("in_month", "month_key")
        self.floors = KeyedTable(
            spark,
            f"{folder}/floors",
            min_price_schema,
            ["product_id", "month_key"],
            by_month,
        )

    def transform(self, messages: DataFrame) -> DataFrame:
        month_key_expr = f"{clock.month_key('scraped_at')} AS month_key"
        prices = parse_price_messages(messages).filter(_IS_VALID_PRICE)
        return prices.selectExpr(
            "msg_offset", "product_id", "scraped_at", "sale_price", month_key_expr
        )

    def write(self, batch_df: DataFrame, epoch: int) -> None:
        """Write alerts for new monthly lows and upsert the minimum prices.

        Only the first message at each price can set a new low. Stored minimums have a null offset, so they sort first.
        """
        if self.floors.has_epoch(epoch):
            return
        keys = self.floors.key
        first_message_aggs = aliased_columns(
            msg_offset="min(msg_offset)", scraped_at="min_by(scraped_at, msg_offset)"
        )
        candidates = materialize(
            batch_df.groupBy(*keys, "sale_price").agg(*first_message_aggs)
        )
        stored_lows = self.floors.read(self.floors.partitioning.touched_by(candidates))
        combined = union_tables(
            candidates,
            stored_lows.join(candidates.select(keys).distinct(), keys, "left_semi"),
        )
        with_previous_min = with_running_aggregates(
            combined, keys, ["msg_offset"], previous_floor=running_min("sale_price")
        )
        with cached(
            with_previous_min.filter(
                "msg_offset IS NOT NULL AND coalesce(sale_price < previous_floor, true)"
            )
        ) as new_lows:
            self.alerts.write_epoch(
                new_lows.filter("previous_floor IS NOT NULL"), epoch
            )
            self.floors.upsert(
                new_lows.groupBy(keys).agg(
                    *aliased_columns(sale_price="min(sale_price)")
                ),
                epoch=epoch,
            )


class HistoryAlerts(StreamJob):
    """Alerts on prices below the product's minimum in ``raw``, computed once when the job is created."""

    def __init__(self, spark: SparkSession, folder: str, raw: DataFrame):
        super().__init__(spark, folder)
        schema = f"{_PRICE_SCHEMA}, stored_floor INT, below_floor_pct DECIMAL(12, 2)"
        self.alerts = EpochTable(spark, f"{folder}/alerts", schema)
        min_prices = (
            raw.filter(_IS_VALID_PRICE)
            .groupBy("product_id")
            .agg(*aliased_columns(stored_floor="min(sale_price)"))
        )
        self.floors = materialize(min_prices)

    def transform(self, messages: DataFrame) -> DataFrame:
        prices = parse_price_messages(messages).filter(_IS_VALID_PRICE)
        return prices.selectExpr("msg_offset", "product_id", "scraped_at", "sale_price")

    def write(self, batch_df: DataFrame, epoch: int) -> None:
        drop_pct_expr = percent_change("sale_price", "stored_floor", of="stored_floor")
        with cached(batch_df) as prices:
            joined = skew_aware_join(
                prices, self.floors, ["product_id"], spread_by="msg_offset", how="inner"
            )
            below_min = joined.filter("sale_price < stored_floor")
            self.alerts.write_epoch(
                below_min.selectExpr("*", f"{drop_pct_expr} AS below_floor_pct"), epoch
            )
