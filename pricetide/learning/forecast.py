"""Forecast a product's daily minimum price from its price history and calendar features.

The forecast adjusts the regular price in log space by the product's typical discount for that day type, shrunk
towards a shared prior, and by a fraction of any price cut that was still active one or two days earlier.
Training grid-searches the three parameters for each day type to minimize absolute error.
"""

from dataclasses import dataclass
from itertools import product

from pyspark.sql import DataFrame

from pricetide.analytics.observations import (
    DAILY_WINDOW_SPEC,
    daily_prices,
    array_quantile,
)
from pricetide.functions import clock, aliased_columns
from pricetide.functions.clock import TimestampLike, timestamp_literal

_LOG_CHANGE = """
    (coalesce(habit, 0) * habit_days - setting.common_discount * setting.prior_days) / (habit_days + setting.prior_days)
    + setting.carry_over * running_cut"""


@dataclass(frozen=True)
class ForecastParams:
    """Forecast parameters. ``prior_days`` is the weight of the ``common_discount`` prior, in days of product history."""

    common_discount: float = 0.0
    prior_days: float = 1.0
    carry_over: float = 0.5

    @property
    def literal(self) -> str:
        return f"struct({', '.join(f'{value!r}D AS {name}' for name, value in vars(self).items())})"


PARAM_GRID = [
    ForecastParams(*values)
    for values in product(
        (0.0, 0.05, 0.1, 0.2), (0.25, 1.0, 4.0, 32.0), (0.0, 0.5, 1.0)
    )
]


def with_regular_price(daily_df: DataFrame) -> DataFrame:
    """Add ``regular``, the 70th percentile of the previous seven daily highs, which is robust to sales and typos."""
    trailing_highs = f"collect_list(high) OVER ({DAILY_WINDOW_SPEC} ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)"
    highs_df = daily_df.selectExpr("*", f"{trailing_highs} AS highs")
    return highs_df.selectExpr(
        "* EXCEPT (highs)", f"{array_quantile('highs', 70)} AS regular"
    )


def build_forecast_features(observations_df: DataFrame) -> DataFrame:
    """Build features for each daily price after a product's first, using only earlier days to avoid leakage."""
    day_kind = f"""
        CASE WHEN {clock.is_campaign_day("date_day")} THEN 'campaign'
             WHEN {clock.is_weekend("date_day")} THEN 'weekend'
             ELSE 'weekday' END"""
    daily_df = with_regular_price(
        daily_prices(observations_df, high="max(sale_price)")
    ).selectExpr("*", f"{day_kind} AS day_kind")
    day_kind_window = "PARTITION BY product_id, day_kind ORDER BY date_day ROWS BETWEEN 9 PRECEDING AND 1 PRECEDING"
    lagged_df = daily_df.selectExpr(
        "*",
        f"lag(struct(date_day, day_kind, price, high)) OVER ({DAILY_WINDOW_SPEC}) AS before",
        f"collect_list(ln(regular / price)) OVER ({day_kind_window}) AS cuts",
    )
    follows_recent_weekday = (
        "datediff(date_day, before.date_day) <= 2 AND before.day_kind = 'weekday'"
    )
    return lagged_df.filter("before IS NOT NULL").selectExpr(
        "product_id",
        "date_day",
        "day_kind",
        "before.price AS previous_price",
        "price AS actual_price",
        "regular",
        f"-{array_quantile('cuts', 50)} AS habit",
        "size(cuts) AS habit_days",
        f"IF({follows_recent_weekday}, greatest(least(ln(before.high / regular), 0.1), -0.3), 0) AS running_cut",
    )


def train(features_df: DataFrame, cutoff: TimestampLike) -> dict[str, ForecastParams]:
    """Grid-search the best parameters for each day type in a single pass.

    Errors are summed as integers so the result does not depend on summation order.
    """
    grid = ", ".join(candidate.literal for candidate in PARAM_GRID)
    train_df = features_df.filter(f"date_day < {timestamp_literal(cutoff)}")
    trials_df = train_df.selectExpr(
        "*", f"posexplode(array({grid})) AS (trial, setting)"
    )
    error = f"sum(BIGINT(abs(ln(actual_price / regular) - ({_LOG_CHANGE})) * 1e5))"
    errors_df = trials_df.groupBy("day_kind", "trial").agg(
        *aliased_columns(error=error)
    )
    best_trials_df = errors_df.groupBy("day_kind").agg(
        *aliased_columns(trial="min_by(trial, struct(error, trial))")
    )
    return {day_kind: PARAM_GRID[trial] for day_kind, trial in best_trials_df.collect()}


def predict(
    features_df: DataFrame, params_by_day_kind: dict[str, ForecastParams]
) -> DataFrame:
    """Compute ``predicted_price`` for each row. Day types unseen in training use the default parameters."""
    params_expr = ForecastParams().literal
    for day_kind, params in params_by_day_kind.items():
        params_expr = f"IF(day_kind = '{day_kind}', {params.literal}, {params_expr})"
    return features_df.selectExpr("*", f"{params_expr} AS setting").selectExpr(
        "product_id",
        "date_day",
        "previous_price",
        "actual_price",
        f"regular * exp({_LOG_CHANGE}) AS predicted_price",
    )


def relative_error(forecasts_df: DataFrame) -> float | None:
    """Return the mean absolute log error relative to a naive previous-price baseline."""
    model_error, baseline_error = (
        f"sum(abs(ln({price} / actual_price)))"
        for price in ("predicted_price", "previous_price")
    )
    return forecasts_df.selectExpr(
        f"try_divide({model_error}, {baseline_error})"
    ).first()[0]
