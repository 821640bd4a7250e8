"""Datasets for dashboard charts that need more than a single ``metric_query`` call."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from pricetide.functions import clock, aliased_columns
from pricetide.functions.listings import link_host
from pricetide.operators.joins import (
    skew_aware_join,
    materialize_unless_small,
    union_tables,
)
from pricetide.operators.ordered import total, with_running_aggregates_by_chunk
from pricetide.semantic.filters import Filter, apply_filters, prune_partitions
from pricetide.semantic.metrics import metric_query
from pricetide.semantic.model import (
    PRODUCT_DIMENSIONS,
    build_partial_aggregates,
    validate_names,
    build_final_aggregates,
)
from pricetide.sources.scratch import materialize
from pricetide.warehouse.facts import build_price_snapshots
from pricetide.warehouse.star import Star


def rank_by_min_price(star: Star, dimension: str = "product_name") -> DataFrame:
    """Rank a dimension's values (titles by default) by their all-time minimum price. Ties share a rank."""
    measures = [
        "snapshots",
        "min_sale_price",
        "average_sale_price",
        "average_unit_price",
    ]
    metrics = materialize(metric_query(star, measures, [dimension]))
    price_counts = (
        metrics.filter("min_sale_price IS NOT NULL")
        .groupBy("min_sale_price")
        .agg(*aliased_columns(tied="count(*)"))
    )
    # Prices are 32-bit integers, so this yields at most 65,536 chunks of up to 65,536 prices each.
    cumulative_counts = with_running_aggregates_by_chunk(
        price_counts,
        "min_sale_price",
        "shiftright(min_sale_price, 16)",
        cheaper=total("tied"),
    )
    ranks = materialize_unless_small(
        cumulative_counts.selectExpr(
            "min_sale_price", "tied", "cheaper + 1 AS floor_rank"
        )
    )
    return skew_aware_join(
        metrics, ranks, ["min_sale_price"], spread_by=dimension, counts="tied"
    ).drop("tied")


def min_price_by_hour_and_weekday(star: Star) -> DataFrame:
    """Pivot the minimum unit price into one row for each of the 24 hours and one column per weekday."""
    snapshots = star.snapshots.filter("scraped_at IS NOT NULL")
    min_price_exprs = {
        weekday.lower(): f"min(unit_price) FILTER (WHERE {clock.iso_weekday('scraped_at')} = {weekday_number})"
        for weekday_number, weekday in enumerate(clock.WEEKDAYS, start=1)
    }
    hourly_metrics = snapshots.groupBy(
        *aliased_columns(hour_of_day="hour(scraped_at)")
    ).agg(*aliased_columns(**min_price_exprs, snapshots="count(*)"))
    hours = snapshots.sparkSession.range(0, 24, numPartitions=1).selectExpr(
        "INT(id) AS hour_of_day"
    )
    return hours.join(hourly_metrics, "hour_of_day", "left").fillna({"snapshots": 0})


def compare_platforms(staged: DataFrame, marketplaces: DataFrame) -> DataFrame:
    """Aggregate prices per platform, using the host of each snapshot's product link.

    Platforms without prices are included. Unknown hosts are grouped under a null platform.
    """
    measures = ["snapshots", "products", "min_unit_price", "average_unit_price"]
    snapshots = build_price_snapshots(
        staged, carry=[f"{link_host('product_link')} AS host"]
    )
    partials = snapshots.groupBy("host", "product_key").agg(
        *build_partial_aggregates(measures)
    )
    platform_partials = skew_aware_join(
        partials, marketplaces, ["host"], spread_by="product_key"
    )
    return (
        union_tables(platform_partials, marketplaces)
        .groupBy("platform_name")
        .agg(*build_final_aggregates(measures))
    )


def price_dashboard(
    star: Star, marketplaces: DataFrame, filters: Sequence[Filter] = ()
) -> DataFrame:
    """Compute the data points for three charts in a single pass over the filtered facts.

    'history' has the average unit price per day, 'golden_hour' the minimum per ISO weekday and hour, and 'platform'
    the minimum per platform. Filters may reference ``scraped_at`` and the product's current attributes.
    """
    validate_names(
        "dashboard filter",
        (condition.member for condition in filters),
        ["scraped_at", *PRODUCT_DIMENSIONS],
    )
    measures = ["snapshots", "average_unit_price", "min_unit_price"]
    products = apply_filters(star.products, filters, PRODUCT_DIMENSIONS)
    hosts = products.selectExpr("product_key", f"{link_host('product_link')} AS host")
    platforms = skew_aware_join(
        hosts, marketplaces, ["host"], spread_by="product_key"
    ).drop("host")

    snapshots = apply_filters(
        prune_partitions(star, filters).snapshots, filters, ["scraped_at"]
    )
    matched_snapshots = skew_aware_join(
        snapshots,
        materialize_unless_small(platforms),
        ["product_key"],
        spread_by="event_id",
        how="inner",
    )
    grouped_by_hour = matched_snapshots.groupBy(
        "platform_name",
        *aliased_columns(day=clock.day_of("scraped_at"), hour="hour(scraped_at)"),
    )
    buckets_expr = f"""stack(3,
        'history', STRING(day),
        'golden_hour', concat({clock.iso_weekday("day")}, '-', lpad(hour, 2, '0')),
        'platform', coalesce(platform_name, 'unknown')) AS (chart, bucket)"""
    partials = grouped_by_hour.agg(*build_partial_aggregates(measures)).selectExpr(
        "*", buckets_expr
    )
    amount_expr = "IF(chart = 'history', average_unit_price, DOUBLE(min_unit_price))"
    chart_metrics = partials.groupBy("chart", "bucket").agg(
        *build_final_aggregates(measures)
    )
    return chart_metrics.selectExpr(
        "chart", "bucket", "snapshots", f"{amount_expr} AS amount"
    )
