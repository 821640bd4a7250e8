"""Dashboard queries over a folder of input tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import row_number

from pricetide.functions.clock import TimestampLike
from pricetide.semantic import charts
from pricetide.semantic.filters import Filter
from pricetide.semantic.metrics import (
    metric_query,
    metrics_at_every_grain,
    metrics_for_all_dimension_rows,
    parse_sort_order,
    unified_view,
)
from pricetide.semantic.model import STANDARD_MEASURES
from pricetide.semantic.rollup import DailyRollup
from pricetide.sources.archive import SECOND_LOAD, Archive
from pricetide.sources.scratch import scratch_path
from pricetide.warehouse.facts import build_price_snapshots
from pricetide.warehouse.staging import stage
from pricetide.warehouse.star import LiveStar


def market_intelligence_view(spark: SparkSession, folder: str) -> DataFrame:
    """Return every price snapshot with all attributes available to dashboards."""
    return unified_view(_load_star(spark, folder))


def semantic_metric_query(
    spark: SparkSession,
    folder: str,
    date_range: tuple[TimestampLike, TimestampLike] = ("2026-03-01", "2026-05-31"),
    top_n: int = 20,
) -> DataFrame:
    """Return the top brand and time slot combinations, ranked by weekend deal count."""
    sort_keys = ["-deals_count", "brand", "time_slot"]
    top_results = metric_query(
        _load_star(spark, folder),
        measures=STANDARD_MEASURES,
        dimensions=["brand", "time_slot"],
        filters=[
            Filter("is_weekend", "=", True),
            Filter("scraped_at", "within_days", date_range),
        ],
        order_by=sort_keys,
        limit=top_n,
    )
    return top_results.select(
        row_number().over(Window.orderBy(parse_sort_order(sort_keys))).alias("place"),
        "*",
    )


def metrics_by_time_grain(spark: SparkSession, folder: str) -> DataFrame:
    """Return the standard measures per hour, day, week, month, quarter and year."""
    return metrics_at_every_grain(_load_star(spark, folder))


def metrics_by_calendar_day(spark: SparkSession, folder: str) -> DataFrame:
    """Return the standard measures for every day in the date dimension."""
    return metrics_for_all_dimension_rows(_load_star(spark, folder), "dates")


def metrics_by_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Return the standard measures for every minute of the day."""
    return metrics_for_all_dimension_rows(_load_star(spark, folder), "minutes")


def metrics_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Return the standard measures for every product in the product dimension."""
    return metrics_for_all_dimension_rows(_load_star(spark, folder), "products").drop(
        "source_id"
    )


def floor_board(spark: SparkSession, folder: str) -> DataFrame:
    """Rank product titles by their all-time minimum price."""
    return charts.rank_by_min_price(_load_star(spark, folder))


def product_price_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily average unit price per product title."""
    trend = metric_query(
        _load_star(spark, folder),
        ["snapshots", "average_unit_price"],
        ["product_name", "scraped_at"],
        time_grain="day",
    )
    return trend.selectExpr(
        "product_name",
        "DATE(scraped_at) AS scraped_on",
        "snapshots",
        "average_unit_price",
    )


def brand_price_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily average unit price per brand."""
    return metric_query(
        _load_star(spark, folder),
        ["snapshots", "average_unit_price"],
        ["brand", "date_day"],
    )


def golden_hour_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    """Return the minimum unit price by hour and weekday."""
    return charts.min_price_by_hour_and_weekday(_load_star(spark, folder))


def deal_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    """Count deals by hour and weekday."""
    return metric_query(
        _load_star(spark, folder), ["snapshots", "deals_count"], ["hour_24", "day_name"]
    )


def deal_radar(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily counts of deals, products seen, and products at their monthly minimum price."""
    daily_metrics = metric_query(
        _load_star(spark, folder),
        ["deals_count", "products", "products_at_floor"],
        ["date_day"],
    )
    return daily_metrics.withColumnRenamed("products", "products_seen")


def brand_comparison(
    spark: SparkSession,
    folder: str,
    brands: Sequence[str] = ("Zuvabi", "Kelumo", "Mầm Lụa"),
) -> DataFrame:
    """Compare price metrics across the given brands."""
    measures = [
        "products",
        "snapshots",
        "min_sale_price",
        "average_sale_price",
        "average_unit_price",
    ]
    return metric_query(
        _load_star(spark, folder), measures, ["brand"], [Filter("brand", "in", brands)]
    )


def platform_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare price metrics across marketplaces."""
    archive = Archive(spark, folder)
    return charts.compare_platforms(stage(archive.raw_events), archive.marketplaces)


def dashboard_refresh(
    spark: SparkSession,
    folder: str,
    title: str = "Tã quần",
    date_range: tuple[TimestampLike, TimestampLike] = ("2026-04-01", "2026-05-31"),
) -> DataFrame:
    """Compute the three dashboard charts for products whose title contains ``title``, over an inclusive date range."""
    filters = [
        Filter("product_name", "contains", title),
        Filter("scraped_at", "within_days", date_range),
    ]
    return charts.price_dashboard(
        _load_star(spark, folder), Archive(spark, folder).marketplaces, filters
    )


def daily_rollup_refresh(
    spark: SparkSession, folder: str, second_load: TimestampLike = SECOND_LOAD
) -> DataFrame:
    """Build the daily rollup, then incrementally refresh it with rows ingested since ``second_load``."""
    archive = Archive(spark, folder)
    rollup = DailyRollup(spark, scratch_path(spark, "daily-rollup"))
    rollup.refresh(
        build_price_snapshots(stage(archive.raw_before(second_load))), number=1
    )
    rollup.refresh(
        build_price_snapshots(stage(archive.raw_since(second_load))), number=2
    )
    return rollup.read().drop("min_unit_price", "refresh")


def weekly_metrics_from_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Return the standard measures and product count per week, computed only from the stored daily rollup."""
    rollup = DailyRollup(spark, scratch_path(spark, "daily-rollup"))
    rollup.refresh(_load_star(spark, folder).snapshots, number=1)
    return rollup.metrics([*STANDARD_MEASURES, "products"], "week")


def _load_star(spark: SparkSession, folder: str) -> LiveStar:
    return LiveStar(Archive(spark, folder).raw_events)
