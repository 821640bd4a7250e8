"""Cluster products by when they are discounted."""

from pyspark.sql import DataFrame

from pricetide.analytics.discounts import DISCOUNT, count_price_observations
from pricetide.functions import clock, aliased_columns
from pricetide.operators.clustering import with_clusters
from pricetide.sources.scratch import materialize

NUM_SEGMENTS = 4
OCCASION_CONDITIONS = {
    "flash": clock.is_flash_sale_hour("scraped_at"),
    "weekend": clock.is_weekend("scraped_at"),
    "campaign": clock.is_campaign_day("scraped_at"),
}


def build_discount_profiles(observations_df: DataFrame) -> DataFrame:
    """Return each product's mean discount per occasion in ``OCCASION_CONDITIONS``, or 0 without observations.

    Discounts are summed as decimals so that the result does not depend on row order.
    """
    weighted_discount = f"CAST({DISCOUNT} * count AS DECIMAL(28, 16))"
    mean_exprs = {
        f"{name}_discount": f"coalesce(DOUBLE(sum(IF({name}, {weighted_discount}, NULL))) / sum(IF({name}, count, NULL)), 0)"
        for name in OCCASION_CONDITIONS
    }
    return (
        count_price_observations(observations_df, **OCCASION_CONDITIONS)
        .groupBy("product_id")
        .agg(*aliased_columns(**mean_exprs))
    )


def cluster_discount_profiles(
    observations_df: DataFrame, num_segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Return the discount profiles with their ``segment``, numbered from least to most often discounted."""
    profiles_df = materialize(build_discount_profiles(observations_df))
    return with_clusters(
        profiles_df,
        [f"{name}_discount" for name in OCCASION_CONDITIONS],
        num_segments,
        "segment",
    )
