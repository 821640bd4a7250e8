"""Stream prices directly into the fact table."""

from pyspark.sql import DataFrame, SparkSession

from pricetide.functions import clock, aliased_columns
from pricetide.functions.listings import parse_stated_pack_quantity
from pricetide.ingest.messages import message_field_text, parse_price_messages
from pricetide.sources.scratch import cached
from pricetide.streaming.job import StreamJob
from pricetide.warehouse.fact_table import FactTable
from pricetide.warehouse.facts import FACTS, build_price_snapshots
from pricetide.warehouse.staging import stage


class LiveFacts(StreamJob):
    """Upserts a fact for every price message and clears the deal flag on existing facts when a lower price arrives."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.facts = FactTable(
            spark, f"{folder}/facts", f"{FACTS}, is_streamed BOOLEAN"
        )

    def adopt(self, raw: DataFrame) -> None:
        """Before the first run, bootstrap the table from raw events that have a product id, price and scrape time."""
        if self.has_started():
            raise RuntimeError(f"the job in {self.folder} has already run")
        complete_events = raw.dropna(subset=["product_id", "sale_price", "scraped_at"])
        self.facts.replace(
            build_price_snapshots(
                stage(complete_events), carry=["false AS is_streamed"]
            )
        )

    def transform(self, messages: DataFrame) -> DataFrame:
        pack_quantity_expr = f"{parse_stated_pack_quantity(message_field_text('pack_quantity'))} AS pack_quantity"
        prices = parse_price_messages(messages)
        staged = prices.selectExpr(
            "msg_offset AS event_id",
            "product_id",
            "sale_price",
            "scraped_at",
            pack_quantity_expr,
        )
        return build_price_snapshots(
            staged, id_prefix="offset ", carry=["true AS is_streamed"]
        )

    def write(self, batch_df: DataFrame, epoch: int) -> None:
        with cached(batch_df) as snapshots:
            self.facts.upsert(snapshots)

    def monthly_deals(self) -> DataFrame:
        """Count facts and deals per product and month. ``revoked`` counts bootstrapped facts that lost the deal flag."""
        group_columns = aliased_columns(
            product_id="product_key", month=clock.month_of("scraped_at")
        )
        facts = self.facts.read()
        counts_by_price = facts.groupBy(*group_columns, "sale_price").agg(
            *aliased_columns(
                facts="count(*)",
                deals="count_if(is_lowest_in_month)",
                adopted="count_if(NOT is_streamed)",
                adopted_without_flag="count_if(NOT is_streamed AND NOT is_lowest_in_month)",
            )
        )
        return counts_by_price.groupBy("product_id", "month").agg(
            *aliased_columns(
                facts="sum(facts)",
                min_sale_price="min(sale_price)",
                deals_count="sum(deals)",
                revoked="coalesce(min_by(adopted_without_flag, sale_price) FILTER (WHERE adopted > 0), 0)",
            )
        )
