"""Filter raw rows to valid price observations and aggregate them into daily prices."""

from pyspark.sql import DataFrame

from pricetide.functions import aliased_columns
from pricetide.functions.clock import day_of, timestamp_literal
from pricetide.warehouse.calendar import FIRST_DAY

SCRAPE_ORDER = ("scraped_at", "id")
# A product has at most one row per calendar day, so window partitions stay small even for a promoted listing.
DAILY_WINDOW_SPEC = "PARTITION BY product_id ORDER BY date_day"


def observations(raw_df: DataFrame) -> DataFrame:
    """Keep rows with a product id, a positive price and a valid scrape time, adding the scrape date as ``date_day``."""
    is_valid_time = f"scraped_at BETWEEN {timestamp_literal(FIRST_DAY)} AND consumed_at"
    valid_df = raw_df.filter(f"product_id != '' AND sale_price > 0 AND {is_valid_time}")
    return valid_df.selectExpr("*", f"{day_of('scraped_at')} AS date_day")


def daily_prices(observations_df: DataFrame, **extra_aggregates: str) -> DataFrame:
    """Compute the minimum ``price`` and any ``extra_aggregates`` per product and observed day."""
    return observations_df.groupBy("product_id", "date_day").agg(
        *aliased_columns(price="min(sale_price)", **extra_aggregates)
    )


def array_quantile(array_expr: str, percentile: int) -> str:
    """Return a SQL expression for the nearest-rank percentile of a small array; null if the array is empty."""
    return f"get(sort_array({array_expr}), INT((size({array_expr}) * {percentile:d} + 99) DIV 100) - 1)"
