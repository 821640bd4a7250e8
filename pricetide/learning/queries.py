"""Train each model on a folder of input tables, score held-out data and log evaluation metrics."""

import logging

from pyspark.sql import DataFrame, SparkSession

from pricetide.analytics.observations import observations
from pricetide.functions.clock import TimestampLike, timestamp_literal
from pricetide.learning import brands, buy_or_wait, forecast
from pricetide.learning.segments import cluster_discount_profiles
from pricetide.sources.archive import Archive
from pricetide.sources.scratch import materialize
from pricetide.warehouse.products import current_products
from pricetide.warehouse.staging import stage

log = logging.getLogger(__name__)

TRAIN_BEFORE = "2026-05-20"


def learn_buy_or_wait(
    spark: SparkSession, folder: str, train_before: TimestampLike = TRAIN_BEFORE
) -> DataFrame:
    """Return the predicted probability that waiting a week saves money, and the actual outcome, for the test period."""
    features_df = materialize(
        buy_or_wait.build_wait_features(observations(Archive(spark, folder).raw_events))
    )
    test_df = features_df.filter(
        f"date_day >= {timestamp_literal(train_before)} AND got_cheaper IS NOT NULL"
    )
    predictions_df = buy_or_wait.predict(
        test_df, buy_or_wait.train(features_df, train_before)
    )
    log.info(
        "buy or wait: area under the ROC curve %s",
        buy_or_wait.area_under_roc(predictions_df),
    )
    return predictions_df


def learn_next_price(
    spark: SparkSession, folder: str, train_before: TimestampLike = TRAIN_BEFORE
) -> DataFrame:
    """Return the actual and forecast daily prices for the test period."""
    features_df = materialize(
        forecast.build_forecast_features(
            observations(Archive(spark, folder).raw_events)
        )
    )
    test_df = features_df.filter(f"date_day >= {timestamp_literal(train_before)}")
    forecasts_df = forecast.predict(test_df, forecast.train(features_df, train_before))
    log.info(
        "next price: error relative to assuming no change %s",
        forecast.relative_error(forecasts_df),
    )
    return forecasts_df


def learn_missing_brand(spark: SparkSession, folder: str) -> DataFrame:
    """Predict a brand for every product that has none or was held out of training."""
    titles_df = materialize(
        brands.build_labelled_titles(
            current_products(stage(Archive(spark, folder).raw_events))
        )
    )
    model = brands.train(titles_df.filter(f"NOT ({brands.IS_HELD_OUT})"))
    predictions_df = materialize(
        brands.predict(
            titles_df.filter(f"known_brand IS NULL OR {brands.IS_HELD_OUT}"), model
        )
    )
    log.info(
        "missing brand: accuracy on held-out products %s",
        brands.accuracy(predictions_df),
    )
    return predictions_df


def learn_discount_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's mean flash-sale, weekend and campaign discounts, and its segment."""
    return cluster_discount_profiles(observations(Archive(spark, folder).raw_events))
