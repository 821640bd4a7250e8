"""Discount analysis relative to each product's usual price, defined as its median for the calendar month.

All functions take the output of ``observations``.
"""

from pyspark.sql import DataFrame

from pricetide.analytics.observations import SCRAPE_ORDER
from pricetide.functions import clock, aliased_columns
from pricetide.functions.prices import at_most_percent
from pricetide.operators.joins import skew_aware_join, materialize_unless_small
from pricetide.operators.ordered import total, with_running_aggregates
from pricetide.operators.quantiles import with_quantiles
from pricetide.sources.scratch import materialize
from pricetide.warehouse.staging import with_details

DISCOUNT = "greatest(1 - sale_price / usual_price, 0)"
IS_DISCOUNTED = at_most_percent("sale_price", 90, of="usual_price")
TOP_HOURS = 3

_MONTH = clock.month_of("scraped_at")
_DISCOUNT_AGGREGATES = {
    "observations": "sum(count)",
    "discounted": f"sum(IF({IS_DISCOUNTED}, count, 0))",
    "mean_discount": f"sum({DISCOUNT} * count) / sum(count)",
}


def count_price_observations(observations_df: DataFrame, **labels: str) -> DataFrame:
    """Count observations per product, ``month``, price and ``labels``, and add the month's ``usual_price``."""
    counts_df = observations_df.groupBy(
        "product_id", "sale_price", *aliased_columns(month=_MONTH, **labels)
    ).count()
    return with_quantiles(
        counts_df, ["product_id", "month"], "sale_price", "count", usual_price=50
    )


def discounts_by_hour(observations_df: DataFrame) -> DataFrame:
    """Aggregate discount frequency and depth by hour, grouping the opening minutes of flash sales separately."""
    labels = {
        "hour_24": "hour(scraped_at)",
        "is_flash_sale_frame": clock.is_flash_sale_frame("scraped_at"),
    }
    product_count_expr = f"count(DISTINCT IF({IS_DISCOUNTED}, product_id, NULL))"
    hourly_df = (
        count_price_observations(observations_df, **labels)
        .groupBy(*labels)
        .agg(
            *aliased_columns(
                **_DISCOUNT_AGGREGATES, discounted_products=product_count_expr
            )
        )
    )
    return hourly_df.selectExpr(
        *labels, "observations", "discounted", "discounted_products", "mean_discount"
    )


def discounts_by_day_kind(observations_df: DataFrame) -> DataFrame:
    """Aggregate discount frequency and depth per brand for double dates (e.g. 11.11), mid-month and ordinary days."""
    counts_df = count_price_observations(
        with_details(observations_df),
        brand="brand",
        day_kind=clock.day_kind("scraped_at"),
    )
    return counts_df.groupBy("brand", "day_kind").agg(
        *aliased_columns(**_DISCOUNT_AGGREGATES)
    )


def rank_cheapest_hours(
    observations_df: DataFrame, top_n: int = TOP_HOURS
) -> DataFrame:
    """Return each product's ``top_n`` hours of the day, ranked by how many days it hit its monthly low in that hour."""
    by_hour = observations_df.groupBy(
        "product_id", "date_day", *aliased_columns(hour_24="hour(scraped_at)")
    )
    # At most 24 rows remain per product and day, so one shuffle by product can serve all downstream steps.
    hourly_min_df = by_hour.agg(*aliased_columns(price="min(sale_price)")).repartition(
        "product_id"
    )
    monthly_min_expr = (
        f"min(price) OVER (PARTITION BY product_id, {clock.month_of('date_day')})"
    )
    hits_by_hour = hourly_min_df.selectExpr(
        "*", f"price = {monthly_min_expr} AS is_hit"
    ).groupBy("product_id", "hour_24")
    hit_counts_df = hits_by_hour.agg(
        *aliased_columns(hit_days="count_if(is_hit)", observed_days="count(*)")
    ).filter("hit_days > 0")
    rank_expr = "row_number() OVER (PARTITION BY product_id ORDER BY hit_days DESC, observed_days, hour_24)"
    ranked_df = hit_counts_df.selectExpr(
        "product_id", f"{rank_expr} AS place", "hour_24", "hit_days", "observed_days"
    )
    return ranked_df.filter(f"place <= {top_n:d}")


def find_discount_episodes(observations_df: DataFrame) -> DataFrame:
    """Return one row per run of consecutive discounted observations of a product.

    Uses gaps and islands: a run and the observation that ends it share the same count of preceding undiscounted rows.
    """
    join_keys = ["product_id", "month"]
    medians_df = (
        count_price_observations(observations_df)
        .groupBy(join_keys)
        .agg(*aliased_columns(usual_price="max(usual_price)"))
    )
    joined_df = skew_aware_join(
        observations_df.selectExpr("*", f"{_MONTH} AS month"),
        materialize_unless_small(medians_df),
        join_keys,
        spread_by="id",
    )
    flagged_df = joined_df.selectExpr(
        "product_id",
        "scraped_at",
        "id",
        "sale_price",
        f"{IS_DISCOUNTED} AS is_discounted",
    )
    runs_df = with_running_aggregates(
        materialize(flagged_df),
        ["product_id"],
        SCRAPE_ORDER,
        run=total("INT(NOT is_discounted)"),
    )
    episodes_df = runs_df.groupBy("product_id", "run").agg(
        *aliased_columns(
            first_id="min_by(id, struct(scraped_at, id))",
            started_at="min(scraped_at)",
            last_seen_at="max(scraped_at) FILTER (WHERE is_discounted)",
            ended_at="max(scraped_at) FILTER (WHERE NOT is_discounted)",
            observations="count_if(is_discounted)",
            lowest_price="min(sale_price) FILTER (WHERE is_discounted)",
        )
    )
    return episodes_df.filter("observations > 0").drop("run")
