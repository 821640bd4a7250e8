"""A daily price index that controls for changes in the mix of scraped products."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from pricetide.analytics.observations import daily_prices
from pricetide.functions import aliased_columns
from pricetide.operators.fixed_effects import estimate_period_effects
from pricetide.sources.scratch import materialize


def price_index(observations_df: DataFrame) -> DataFrame:
    """Compute the time-product dummy index: 100 on the first day, null on days not linked to it by shared products."""
    daily_df = materialize(daily_prices(observations_df))
    # One row per calendar day, so the unpartitioned window and the broadcast are both safe.
    counts_df = daily_df.groupBy("date_day").agg(*aliased_columns(products="count(*)"))
    periods_df = materialize(
        counts_df.selectExpr("*", "row_number() OVER (ORDER BY date_day) - 1 AS period")
    )
    log_prices_df = daily_df.join(broadcast(periods_df), "date_day").selectExpr(
        "product_id AS item", "period", "ln(price) AS value"
    )
    effects = estimate_period_effects(log_prices_df, periods_df.count())
    index_literals = ", ".join(
        "NULL" if effect is None else f"{100 * math.exp(effect)!r}D"
        for effect in effects
    )
    return periods_df.selectExpr(
        "date_day",
        "products",
        f"DOUBLE(array({index_literals})[period]) AS price_index",
    )
