"""Test that the models beat simple baselines on held-out data and do not leak future data."""

import numpy as np
import pytest
from pyspark.sql.functions import expr

from pricetide.analytics.observations import observations
from pricetide.learning import brands, buy_or_wait, forecast, queries
from pricetide.learning.queries import TRAIN_BEFORE
from pricetide.learning.segments import cluster_discount_profiles
from pricetide.sources.archive import Archive
from pricetide.specification import with_shared_definitions
from tests.comparison import assert_same_table, run_sql
from tests.frames import make_df, make_raw_event, make_raw_df, rows_of


@pytest.fixture
def observed(spark, medium_data):
    return observations(Archive(spark, medium_data).raw_events)


def with_perturbed_prices(observations_df, condition: str):
    """Replace prices with arbitrary values where the condition holds, then repartition the observations."""
    price = expr(f"IF({condition}, pmod(hash(id), 900000) + 1, sale_price)")
    return observations_df.withColumn("sale_price", price).repartition(5)


def test_buy_or_wait_exceeds_auc_threshold(spark, medium_data):
    predictions_df = queries.learn_buy_or_wait(spark, medium_data)
    expected_sql = """
        SELECT d.*, bool_or(e.price::BIGINT * 100 <= d.price::BIGINT * 95) AS got_cheaper
        FROM daily_prices d
        JOIN daily_prices e ON e.product_id = d.product_id AND e.date_day - d.date_day BETWEEN 1 AND 7
        WHERE d.date_day >= '2026-05-20' GROUP BY ALL"""
    assert_same_table(
        predictions_df.drop("wait_probability"),
        run_sql(medium_data, with_shared_definitions(expected_sql)),
    )

    labels, scores = map(
        np.array, zip(*rows_of(predictions_df, "got_cheaper", "wait_probability"))
    )
    auc = (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2
    assert 0 < scores.min() and scores.max() < 1
    assert buy_or_wait.area_under_roc(predictions_df) == pytest.approx(auc)
    assert auc > 0.7


def test_buy_or_wait_does_not_leak_future_prices(observed):
    def predict_first_test_day(df):
        features_df = buy_or_wait.build_wait_features(df)
        predictions_df = buy_or_wait.predict(
            features_df.filter(f"date_day = '{TRAIN_BEFORE}'"),
            buy_or_wait.train(features_df, TRAIN_BEFORE),
        )
        return rows_of(predictions_df, "product_id", "wait_probability")

    perturbed_df = with_perturbed_prices(observed, f"date_day > '{TRAIN_BEFORE}'")
    assert predict_first_test_day(perturbed_df) == predict_first_test_day(observed)


def test_forecast_beats_naive_baseline(spark, medium_data):
    forecasts_df = queries.learn_next_price(spark, medium_data)
    expected_sql = """
        SELECT product_id, date_day, lag(price) OVER (PARTITION BY product_id ORDER BY date_day) AS previous_price,
               price AS actual_price
        FROM daily_prices QUALIFY date_day >= '2026-05-20' AND previous_price IS NOT NULL"""
    assert_same_table(
        forecasts_df.drop("predicted_price"),
        run_sql(medium_data, with_shared_definitions(expected_sql)),
    )

    previous, actual, predicted = np.log(
        rows_of(forecasts_df, "previous_price", "actual_price", "predicted_price")
    ).T
    relative_error = (
        np.abs(predicted - actual).mean() / np.abs(previous - actual).mean()
    )
    assert forecast.relative_error(forecasts_df) == pytest.approx(relative_error)
    assert relative_error < 0.85


def test_forecast_does_not_leak_same_day_prices(observed):
    def forecast_first_test_day(df):
        features_df = forecast.build_forecast_features(df)
        forecasts_df = forecast.predict(
            features_df.filter(f"date_day = '{TRAIN_BEFORE}'"),
            forecast.train(features_df, TRAIN_BEFORE),
        )
        return rows_of(forecasts_df, "product_id", "predicted_price")

    perturbed_df = with_perturbed_prices(observed, f"date_day >= '{TRAIN_BEFORE}'")
    assert forecast_first_test_day(perturbed_df) == forecast_first_test_day(observed)


def test_models_fall_back_to_defaults_without_training_data(spark):
    post_cutoff_df = observations(
        make_raw_df(
            spark,
            make_raw_event(1, scraped="2026-06-01"),
            make_raw_event(2, scraped="2026-06-02"),
        )
    )
    features_df = buy_or_wait.build_wait_features(post_cutoff_df)
    predictions_df = buy_or_wait.predict(
        features_df, buy_or_wait.train(features_df, TRAIN_BEFORE)
    )
    assert set(rows_of(predictions_df, "wait_probability")) == {(0.5,)}
    features_df = forecast.build_forecast_features(post_cutoff_df)
    assert rows_of(
        forecast.predict(features_df, forecast.train(features_df, TRAIN_BEFORE)),
        "predicted_price",
    ) == [(100,)]


def test_brand_classifier_exceeds_holdout_accuracy_threshold(spark, medium_data):
    predictions_df = queries.learn_missing_brand(spark, medium_data)
    expected_sql = """
        SELECT product_id, nullif(nullif(trim(lower(brand), ' '), ''), 'no brand') AS known_brand
        FROM products WHERE product_id <> '' AND (known_brand IS NULL OR md5(product_id) < '3')"""
    assert_same_table(
        predictions_df.drop("predicted_brand"),
        run_sql(medium_data, with_shared_definitions(expected_sql)),
    )
    assert brands.accuracy(predictions_df) > 0.75


def test_unknown_titles_default_to_most_common_brand(spark):
    branded_rows = [
        ("1", "tã Aa", "Aa"),
        ("2", "sữa Aa", " AA"),
        ("3", "khăn", "Aa"),
        ("4", "tã Bb", "Bb"),
        ("5", "sữa Bb", "Bb"),
    ]
    unbranded_rows = [("6", "bình BB", "No Brand"), ("7", None, None)]
    titles_df = brands.build_labelled_titles(
        make_df(
            spark,
            "product_key STRING, product_name STRING, brand STRING",
            branded_rows + unbranded_rows,
        )
    )
    unbranded_df = titles_df.filter("known_brand IS NULL")
    predictions_df = brands.predict(unbranded_df, brands.train(titles_df))
    assert rows_of(predictions_df, "product_id", "predicted_brand") == [
        ("6", "bb"),
        ("7", "aa"),
    ]
    assert rows_of(
        brands.predict(unbranded_df, brands.train(unbranded_df)), "predicted_brand"
    ) == [(None,), (None,)]


def test_segments_explain_most_variance_regardless_of_partitioning(
    spark, medium_data, observed
):
    segmented_df = queries.learn_discount_segments(spark, medium_data)
    expected_sql = """
        SELECT product_id,
               coalesce(avg(discount) FILTER (hour(scraped_at) IN (0, 9, 12, 21)), 0) AS flash_discount,
               coalesce(avg(discount) FILTER (isodow(scraped_at) > 5), 0) AS weekend_discount,
               coalesce(avg(discount) FILTER (day(scraped_at) IN (15, month(scraped_at))), 0) AS campaign_discount
        FROM discounts GROUP BY ALL"""
    assert_same_table(
        segmented_df.drop("segment"),
        run_sql(medium_data, with_shared_definitions(expected_sql)),
    )

    matrix = np.array(rows_of(segmented_df.drop("product_id")))
    points, segments = matrix[:, :3], matrix[:, 3]
    inertia = sum(
        points[segments == segment].var(axis=0).sum() * (segments == segment).sum()
        for segment in range(4)
    )
    assert inertia <= 0.4 * points.var(axis=0).sum() * len(points)
    assert rows_of(cluster_discount_profiles(observed.repartition(5))) == rows_of(
        segmented_df
    )
