"""Predict a listing's brand from its title.

The model is a decision list (Yarowsky, 1994): each word maps to its most frequent brand, and a title is classified by
its highest-confidence word. The model has one row per word regardless of the number of brands, and is never collected
to the driver.
"""

from pyspark.sql import DataFrame

from pricetide.functions import aliased_columns, quoted
from pricetide.functions.listings import NO_BRAND, title_words
from pricetide.operators.joins import skew_aware_join, materialize_unless_small

# Hold out 3/16 of the branded products from training for evaluation.
IS_HELD_OUT = "left(md5(product_id), 1) IN ('0', '1', '2')"


def build_labelled_titles(products_df: DataFrame) -> DataFrame:
    """Return each product's ``known_brand`` and ``words``, adding an empty token as a most-frequent-brand fallback."""
    brand = f"nullif(nullif(trim(lower(brand)), ''), {quoted(NO_BRAND.lower())})"
    words = title_words("coalesce(product_name, '')")
    return products_df.filter("product_key != ''").selectExpr(
        "product_key AS product_id",
        f"{brand} AS known_brand",
        f"array_append({words}, '') AS words",
    )


def train(titles_df: DataFrame) -> DataFrame:
    """Return the most frequent ``brand`` per ``word``, with a ``certainty`` score smoothed to penalize rare words."""
    words_df = titles_df.filter("known_brand IS NOT NULL").selectExpr(
        "known_brand", "explode(words) AS word"
    )
    counts_df = words_df.groupBy("word", "known_brand").count()
    return counts_df.groupBy("word").agg(
        *aliased_columns(
            brand="min_by(known_brand, struct(-count, known_brand))",
            certainty="max(count) / (sum(count) + 1)",
        )
    )


def predict(titles_df: DataFrame, model_df: DataFrame) -> DataFrame:
    """Return each product's ``predicted_brand``, which is null only if the model is empty."""
    words_df = titles_df.selectExpr(
        "product_id", "known_brand", "explode(words) AS word"
    )
    candidates_df = skew_aware_join(
        words_df, materialize_unless_small(model_df), ["word"], spread_by="product_id"
    )
    best_brand = "max_by(brand, struct(certainty, brand))"
    return candidates_df.groupBy("product_id", "known_brand").agg(
        *aliased_columns(predicted_brand=best_brand)
    )


def accuracy(predictions_df: DataFrame) -> float | None:
    """Return the fraction of correct predictions among products with a known brand."""
    return predictions_df.selectExpr("avg(INT(predicted_brand = known_brand))").first()[
        0
    ]
