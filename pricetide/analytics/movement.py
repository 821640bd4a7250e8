"""Time series analysis of product prices. All functions take the output of ``observations``."""

from pyspark.sql import DataFrame

from pricetide.analytics.observations import (
    DAILY_WINDOW_SPEC,
    SCRAPE_ORDER,
    daily_prices,
    array_quantile,
)
from pricetide.functions import aliased_columns
from pricetide.functions.clock import month_of
from pricetide.functions.prices import percent_change
from pricetide.operators.joins import skew_aware_join, materialize_unless_small
from pricetide.operators.ordered import previous_row, with_running_aggregates

LOOKAHEAD_DAYS = 7
BASELINE_DAYS = 14
MIN_BASELINE_DAYS = 3


def changes(observations_df: DataFrame) -> DataFrame:
    """Return observations whose price differs from the product's previous observation."""
    prices_df = observations_df.selectExpr(
        "product_id", "scraped_at", "id", "sale_price"
    )
    lagged_df = with_running_aggregates(
        prices_df,
        ["product_id"],
        SCRAPE_ORDER,
        before=previous_row(*SCRAPE_ORDER, "sale_price"),
    )
    return lagged_df.filter("sale_price != before.sale_price").selectExpr(
        "id",
        "product_id",
        "scraped_at",
        "before.scraped_at AS previous_at",
        "before.sale_price AS old_price",
        "sale_price AS new_price",
        f"{percent_change('old_price', 'new_price', of='old_price', precision=14)} AS change_pct",
    )


def fit_price_trends(observations_df: DataFrame) -> DataFrame:
    """Fit a least-squares line to each product's daily prices. Sums are exact, so a flat trend has a slope of zero."""
    points_df = daily_prices(observations_df).selectExpr(
        "*", "CAST(unix_date(date_day) AS DECIMAL(8, 0)) AS x"
    )
    stats_df = points_df.groupBy("product_id").agg(
        *aliased_columns(
            days="INT(count(*))",
            first_day="min(date_day)",
            last_day="max(date_day)",
            mean_price="avg(price)",
            first_offset="DOUBLE(min(x) * count(*) - sum(x)) / count(*)",
            covariance="INT(count(*)) * sum(x * price) - sum(x) * sum(price)",
            variance="INT(count(*)) * sum(x * x) - sum(x) * sum(x)",
        )
    )
    slope_expr = "DOUBLE(covariance) / DOUBLE(variance)"
    return stats_df.filter("days > 1").selectExpr(
        "product_id",
        "days",
        "first_day",
        "last_day",
        f"mean_price + {slope_expr} * first_offset AS fitted_first",
        f"mean_price + {slope_expr} * (first_offset + datediff(last_day, first_day)) AS fitted_last",
        "CASE WHEN covariance > 0 THEN 'rising' WHEN covariance < 0 THEN 'falling' ELSE 'flat' END AS direction",
    )


def compare_latest_to_min_prices(observations_df: DataFrame) -> DataFrame:
    """Compare each product's latest price with its minimum for that month and its all-time minimum."""
    monthly_df = observations_df.groupBy(
        "product_id", *aliased_columns(month=month_of("scraped_at"))
    ).agg(
        *aliased_columns(
            latest="max(struct(scraped_at, id, sale_price, product_name))",
            cheapest="max(struct(-sale_price AS saving, scraped_at))",
            month_floor="min(sale_price)",
        )
    )
    products_df = monthly_df.groupBy("product_id").agg(
        *aliased_columns(
            latest="max(latest)",
            cheapest="max(cheapest)",
            all_time_floor="min(month_floor)",
            month_floor="max_by(month_floor, month)",
        )
    )
    return products_df.selectExpr(
        "product_id",
        "latest.product_name",
        "latest.sale_price AS last_price",
        "latest.scraped_at AS last_seen_at",
        "month_floor",
        "all_time_floor",
        "cheapest.scraped_at AS floor_last_seen_at",
        f"{percent_change('month_floor', 'last_price', of='last_price')} AS above_floor_pct",
    )


def forward_fill_daily_prices(observations_df: DataFrame) -> DataFrame:
    """Return one row per day from each product's first to last observation, forward-filling the closing price."""
    close_expr = "max_by(sale_price, struct(scraped_at, id))"
    daily_df = daily_prices(
        observations_df,
        observations="count(*)",
        high="max(sale_price)",
        close_price=close_expr,
    )
    spans_df = daily_df.selectExpr(
        "*",
        f"coalesce(datediff(lead(date_day) OVER ({DAILY_WINDOW_SPEC}), date_day), 1) AS days_covered",
    )
    return spans_df.selectExpr(
        "*", "explode(sequence(0, days_covered - 1)) AS days_stale"
    ).selectExpr(
        "product_id",
        "date_day + days_stale AS date_day",
        "IF(days_stale = 0, observations, 0) AS observations",
        "IF(days_stale = 0, price, NULL) AS low_price",
        "IF(days_stale = 0, high, NULL) AS high_price",
        "close_price",
        "days_stale",
    )


def detect_anomalies(observations_df: DataFrame) -> DataFrame:
    """Return observations above twice or below half the median daily price of the preceding two weeks.

    The daily min and max identify days with anomalies, so only those few days are joined back to the observations.
    """
    recent_prices_expr = f"collect_list(price) OVER ({DAILY_WINDOW_SPEC} RANGE BETWEEN {BASELINE_DAYS} PRECEDING AND 1 PRECEDING)"
    daily_df = daily_prices(observations_df, high="max(sale_price)").selectExpr(
        "*", f"{recent_prices_expr} AS recent"
    )
    daily_df = daily_df.selectExpr(
        "*",
        f"{array_quantile('recent', 50)} AS baseline",
        "size(recent) AS baseline_days",
    )
    anomalous_days_df = daily_df.filter(
        f"baseline_days >= {MIN_BASELINE_DAYS} AND (high > baseline * 2L OR price * 2L < baseline)"
    )

    join_keys = ["product_id", "date_day"]
    baselines_df = materialize_unless_small(
        anomalous_days_df.selectExpr(*join_keys, "baseline", "baseline_days")
    )
    joined_df = skew_aware_join(
        observations_df, baselines_df, join_keys, spread_by="id", how="inner"
    )
    anomaly_type_expr = "CASE WHEN sale_price > baseline * 2L THEN 'spike' WHEN sale_price * 2L < baseline THEN 'drop' END"
    return joined_df.selectExpr(
        "id",
        "product_id",
        "scraped_at",
        "sale_price",
        "baseline",
        "baseline_days",
        f"{anomaly_type_expr} AS kind",
    ).filter("kind IS NOT NULL")


def compute_waiting_savings(
    observations_df: DataFrame, lookahead_days: int = LOOKAHEAD_DAYS
) -> DataFrame:
    """For each daily price, return the lowest price in the lookahead window, the days until then and the saving."""
    future_min_expr = f"min(struct(price, date_day)) OVER ({DAILY_WINDOW_SPEC} RANGE BETWEEN 1 FOLLOWING AND {lookahead_days:d} FOLLOWING)"
    lookahead_df = daily_prices(observations_df).selectExpr(
        "*", f"{future_min_expr} AS best"
    )
    return lookahead_df.selectExpr(
        "product_id",
        "date_day",
        "price",
        "best.price AS best_later_price",
        "datediff(best.date_day, date_day) AS days_to_wait",
        "IF(best.price > price, 0, price - best.price) AS saving",
    )
