"""Logistic regression model that predicts whether a price will drop by at least 5% within the next week."""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array

from pricetide.analytics.movement import LOOKAHEAD_DAYS
from pricetide.analytics.observations import DAILY_WINDOW_SPEC, daily_prices
from pricetide.functions import clock, aliased_columns
from pricetide.functions.clock import TimestampLike, timestamp_literal
from pricetide.functions.prices import at_most_percent
from pricetide.learning.forecast import with_regular_price
from pricetide.sources.scratch import materialize

CHEAPER_PERCENT = 95

_CHEAPER_DAYS = f"size(filter(recent, earlier -> {at_most_percent('earlier', CHEAPER_PERCENT, of='price')}))"
_DAYS_AHEAD = f"sequence(date_day + 1, date_day + {LOOKAHEAD_DAYS})"
# Every feature is discretized, so there are fewer than 10,000 distinct examples.
FEATURES = {
    "share_of_cheaper_days": f"round(sqrt(({_CHEAPER_DAYS} + 0.3D) / (size(recent) + 1)), 1)",
    "depth_of_discount": "round(greatest(least(ln(coalesce(regular, price) / price), 0.4), -0.1) * 20) / 8",
    "days_seen_lately": "round(log2(days_in_four_weeks) * 2) / 10",
    "campaign_ahead": f"DOUBLE(exists({_DAYS_AHEAD}, ahead -> {clock.is_campaign_day('ahead')}))",
}


@dataclass(frozen=True)
class WaitModel:
    """Coefficients for the log odds of a price drop as a linear function of ``FEATURES``."""

    intercept: float
    weights: dict[str, float]


def build_wait_features(observations_df: DataFrame) -> DataFrame:
    """Build point-in-time ``FEATURES`` per daily price. The ``got_cheaper`` label is null if the next week has no price."""
    daily_df = with_regular_price(
        daily_prices(observations_df, high="max(sale_price)")
    ).selectExpr(
        "*",
        f"collect_list(price) OVER ({DAILY_WINDOW_SPEC} ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS recent",
        f"count(*) OVER ({DAILY_WINDOW_SPEC} RANGE BETWEEN 27 PRECEDING AND CURRENT ROW) AS days_in_four_weeks",
        f"min(price) OVER ({DAILY_WINDOW_SPEC} RANGE BETWEEN 1 FOLLOWING AND {LOOKAHEAD_DAYS} FOLLOWING) AS best_later",
    )
    label = at_most_percent("best_later", CHEAPER_PERCENT, of="price")
    return daily_df.select(
        "product_id",
        "date_day",
        "price",
        *aliased_columns(got_cheaper=label, **FEATURES),
    )


def train(features_df: DataFrame, cutoff: TimestampLike) -> WaitModel:
    """Fit the model on examples whose entire lookahead window falls before ``cutoff``.

    Identical examples are aggregated into weighted rows in one pass, so the optimizer iterates only over those rows.
    """
    labelled_df = features_df.filter(
        f"got_cheaper IS NOT NULL AND date_day + {LOOKAHEAD_DAYS + 1} <= {timestamp_literal(cutoff)}"
    )
    counts_df = materialize(
        labelled_df.groupBy(
            *aliased_columns(label="DOUBLE(got_cheaper)"), *FEATURES
        ).count()
    )
    has_both_classes = counts_df.selectExpr("min(label) < max(label)").first()[0]
    if not has_both_classes:
        return WaitModel(0.0, {})
    train_df = counts_df.withColumn("features", array_to_vector(array(*FEATURES)))
    lr_model = LogisticRegression(weightCol="count", regParam=0.001, tol=1e-4).fit(
        train_df
    )
    # Round for reproducibility: the last digits depend on floating-point summation order.
    weights = lr_model.coefficients.toArray().round(5).tolist()
    return WaitModel(round(lr_model.intercept, 5), dict(zip(FEATURES, weights)))


def predict(features_df: DataFrame, model: WaitModel) -> DataFrame:
    """Predict ``wait_probability``, the probability of a price drop, for each row."""
    terms = [
        f"{model.intercept!r}D",
        *(f"{weight!r}D * {name}" for name, weight in model.weights.items()),
    ]
    probability = f"1 / (1 + exp(-({' + '.join(terms)})))"
    return features_df.selectExpr(
        "product_id",
        "date_day",
        "price",
        "got_cheaper",
        f"{probability} AS wait_probability",
    )


def area_under_roc(predictions_df: DataFrame) -> float | None:
    """Compute ROC AUC, the probability that a positive example scores higher than a negative one.

    There are few distinct scores, so the unpartitioned window stays small.
    """
    class_counts = aliased_columns(
        yes="count_if(got_cheaper)", no="count_if(NOT got_cheaper)"
    )
    scores_df = predictions_df.groupBy("wait_probability").agg(*class_counts)
    ranked_df = scores_df.selectExpr(
        "*", "sum(no) OVER (ORDER BY wait_probability) - no / 2 AS beaten"
    )
    return ranked_df.selectExpr(
        "try_divide(sum(yes * beaten), DOUBLE(sum(yes)) * sum(no))"
    ).first()[0]
