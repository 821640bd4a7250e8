"""Staging layer: extract JSON-only fields of raw events into typed columns, without filtering or deduplicating."""

from pyspark.sql import DataFrame

from pricetide.functions.json_values import restore_number_text, extract_top_level_value
from pricetide.functions.listings import parse_stated_pack_quantity

STAGED_COLUMNS = (
    "event_id",
    "product_id",
    "product_name",
    "brand",
    "unit",
    "pack_quantity",
    "product_link",
    "sale_price",
    "scraped_at",
    "consumed_at",
)

_PARSE_DETAILS_EXPR = (
    "from_json(raw_data, 'brand STRING, unit STRING, product_link STRING') AS _details"
)
_DETAIL_COLUMN_EXPRS = (
    restore_number_text("_details.brand", "raw_data", "'$.brand'") + " AS brand",
    restore_number_text("_details.unit", "raw_data", "'$.unit'") + " AS unit",
    restore_number_text("_details.product_link", "raw_data", "'$.product_link'")
    + " AS product_link",
    parse_stated_pack_quantity(extract_top_level_value("raw_data", "pack_quantity"))
    + " AS pack_quantity",
)


def with_details(df: DataFrame) -> DataFrame:
    """Add brand, unit, link and pack quantity. Spark prunes the JSON parsing from queries that use none of them."""
    return df.selectExpr("*", _PARSE_DETAILS_EXPR).selectExpr(
        "* EXCEPT (_details)", *_DETAIL_COLUMN_EXPRS
    )


def stage(raw_df: DataFrame) -> DataFrame:
    """Return the ``STAGED_COLUMNS``, plus ``batch_id`` and ``raw_data`` for downstream models that need them."""
    return with_details(raw_df).withColumnRenamed("id", "event_id")


def staging_view_sql(raw_relation: str) -> str:
    """Return the SQL for a catalog view that exposes the ``STAGED_COLUMNS``."""
    return f"""
        SELECT {", ".join(STAGED_COLUMNS)}
        FROM (SELECT *, id AS event_id, {", ".join(_DETAIL_COLUMN_EXPRS)} FROM (SELECT *, {_PARSE_DETAILS_EXPR} FROM {raw_relation}))
    """
