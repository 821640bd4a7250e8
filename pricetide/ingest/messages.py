"""Serialize and parse the topic's two message types: DATA carries one price, and EOF marks the end of a batch.

Parsing supports both batch and streaming DataFrames and never fails on an invalid payload.
"""

from pyspark.sql import DataFrame

from pricetide.functions import eval_each_once
from pricetide.functions.clock import format_timestamp, parse_timestamp
from pricetide.functions.json_values import (
    has_value,
    int32,
    to_json_line,
    json_object_schema,
    json_value_text,
    with_parsed_json,
)

TEXT_KEYS = ("batch_id", "product_id", "product_name", "brand", "unit", "product_link")
# Required keys of a DATA message. Together they form the event deduplication key.
EVENT_KEYS = ("batch_id", "product_id", "product_name", "sale_price", "scraped_at")

IS_VALID_DATA = "route = 'data' AND reason IS NULL"
IS_MARKER = "route = 'eof' AND batch_id IS NOT NULL"
IS_PRICE = "route = 'data' AND product_id IS NOT NULL AND sale_price IS NOT NULL AND scraped_at IS NOT NULL"

_MESSAGE_SCHEMA = json_object_schema(
    "type", *TEXT_KEYS, "pack_quantity", "sale_price", "scraped_at", "timestamp"
)


def build_data_payload(**overrides: str) -> str:
    """Build a DATA payload. Each field comes from the column of the same name unless overridden with an expression."""
    keys = (
        "batch_id",
        "product_id",
        "product_name",
        "brand",
        "unit",
        "pack_quantity",
        "sale_price",
        "product_link",
    )
    values = {key: overrides.get(key, key) for key in keys}
    return to_json_line(
        type="'DATA'",
        **values,
        scraped_at=format_timestamp(overrides.get("scraped_at", "scraped_at")),
    )


def build_marker_payload(ts: str) -> str:
    """Build an EOF payload from the ``batch_id`` column and the given timestamp."""
    return to_json_line(
        type="'EOF'", batch_id="batch_id", timestamp=format_timestamp(ts)
    )


def message_field_text(key: str) -> str:
    """Extract a message field as text from the output of ``parse_messages``."""
    return json_value_text(f"message.{key}", "payload", f"'$.{key}'")


def parse_messages(messages_df: DataFrame) -> DataFrame:
    """Add a typed column for each payload field, set to null if the value is missing or has the wrong type.

    ``route`` is 'data', 'eof', 'other' or 'malformed'. ``reason`` is the rejection reason for messages that are
    neither valid data nor a valid EOF marker. ``message`` holds the original values.
    """
    route = """
        CASE WHEN message IS NULL THEN 'malformed'
             WHEN STRING(message.type) = 'DATA' THEN 'data'
             WHEN STRING(message.type) = 'EOF' THEN 'eof'
             ELSE 'other' END"""
    typed_df = with_parsed_json(
        messages_df, "message", "payload", _MESSAGE_SCHEMA
    ).selectExpr(
        "*",
        f"{route} AS route",
        *(f"{message_field_text(key)} AS {key}" for key in TEXT_KEYS),
        f"{int32('message.pack_quantity')} AS pack_quantity",
        f"{int32('message.sale_price')} AS sale_price",
        f"{parse_timestamp('STRING(message.scraped_at)')} AS scraped_at",
        f"{parse_timestamp('STRING(message.timestamp)')} AS closed_at",
    )
    reason = f"""
        CASE WHEN route = 'malformed' THEN 'malformed'
             WHEN route = 'other' THEN 'unknown_type'
             WHEN route = 'eof' THEN IF(batch_id IS NULL, 'marker_without_batch', NULL)
             WHEN {" OR ".join(f"message.{key} IS NULL" for key in EVENT_KEYS)} THEN 'missing_key'
             WHEN sale_price IS NULL AND {has_value("message.sale_price")} THEN 'bad_price'
             WHEN scraped_at IS NULL AND {has_value("message.scraped_at")} THEN 'bad_time' END"""
    return typed_df.selectExpr("*", f"{reason} AS reason")


def parse_price_messages(messages_df: DataFrame) -> DataFrame:
    """Return parsed DATA messages with a non-null product ID, price and timestamp."""
    filter_cols = ("route", "product_id", "sale_price", "scraped_at")
    return (
        parse_messages(messages_df)
        .selectExpr(
            f"* EXCEPT ({', '.join(filter_cols)})", eval_each_once(*filter_cols)
        )
        .filter(IS_PRICE)
    )


def decode(messages_df: DataFrame) -> DataFrame:
    """Decode each message into a flat row. Payload columns are null for messages that are neither DATA nor EOF."""
    payload_cols = (
        "batch_id",
        "product_id",
        "product_name",
        "brand",
        "unit",
        "pack_quantity",
        "sale_price",
        "product_link",
    )
    return parse_messages(messages_df).selectExpr(
        "msg_offset",
        "route",
        *(
            f"IF(route IN ('data', 'eof'), {column}, NULL) AS {column}"
            for column in payload_cols
        ),
        "CASE route WHEN 'data' THEN scraped_at WHEN 'eof' THEN closed_at END AS event_time",
    )


def rejected(parsed_df: DataFrame) -> DataFrame:
    """Return the parsed messages to quarantine, with their original payloads."""
    return parsed_df.filter("reason IS NOT NULL").selectExpr(
        "msg_offset", "reason", "payload"
    )
