"""Publish search responses or replay stored events to the topic. EOF markers are sent after all data."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from pricetide.functions import aliased_columns, quoted
from pricetide.functions.listings import DEFAULT_UNIT, pack_quantity
from pricetide.ingest.messages import build_data_payload, build_marker_payload
from pricetide.ingest.search import DEFAULT_LAYOUT, ResponseLayout, parse_result_items
from pricetide.operators.joins import union_tables
from pricetide.operators.ordered import total, with_running_aggregates
from pricetide.sources.scratch import materialize
from pricetide.sources.topics import Topic
from pricetide.warehouse.staging import stage

log = logging.getLogger(__name__)

_PRODUCT_COLUMNS = (
    "product_id",
    "product_name",
    "brand",
    "pack_quantity",
    "sale_price",
    "product_link",
)


@dataclass(frozen=True)
class PublishResult:
    """The published ``messages`` as typed rows, and a per-batch ``report`` of response and message counts."""

    messages: DataFrame
    report: DataFrame


def publish(
    responses_df: DataFrame,
    topic: Topic,
    batch_id: str | None = None,
    layout: ResponseLayout = DEFAULT_LAYOUT,
) -> PublishResult:
    """Publish a DATA message per search result, then an EOF marker per batch, optionally filtered by ``batch_id``.

    A response with any invalid item is dropped entirely. A batch gets an EOF marker even if it has no results.
    """
    if batch_id is not None:
        responses_df = responses_df.filter(f"batch_id = {quoted(batch_id)}")
    items_df = parse_result_items(responses_df, layout=layout).selectExpr(
        "* EXCEPT (host, keyword, http_status, problem)",
        f"{pack_quantity('product_name')} AS pack_quantity",
        "position IS NOT NULL AND NOT spoiled AS is_sent",
    )
    outbox_df = materialize(items_df)
    aggregations = aliased_columns(
        responses="count_if(coalesce(position, 1) = 1)",
        failed_responses="count_if(outcome IN ('failed', 'unreadable'))",
        dropped_responses="count_if(spoiled AND position = 1)",
        messages_sent="count_if(is_sent)",
        closed_at="max(fetched_at)",
    )
    report_df = materialize(outbox_df.groupBy("batch_id").agg(*aggregations))

    # Send the listed price if it overflows 64 bits, so the consumer rejects it instead of ingesting a null.
    price = "coalesce(CAST(sale_price AS VARIANT), CAST(listed_price AS VARIANT))"
    payload = build_data_payload(
        unit=quoted(DEFAULT_UNIT), sale_price=price, scraped_at="fetched_at"
    )
    valid_df = outbox_df.filter("is_sent")
    topic.send(valid_df.selectExpr("batch_id", f"{payload} AS payload"))
    topic.send(
        report_df.selectExpr(
            "batch_id", f"{build_marker_payload('closed_at')} AS payload"
        )
    )

    count_cols = ("messages_sent", "failed_responses", "dropped_responses")
    totals = report_df.selectExpr(
        "count(*) AS batches", *(f"sum({column}) AS {column}" for column in count_cols)
    ).first()
    log.info("published %s", totals.asDict())

    data_df = valid_df.selectExpr(
        "'DATA' AS type",
        "batch_id",
        "response_id",
        "position",
        *_PRODUCT_COLUMNS,
        "fetched_at AS sent_at",
    )
    markers_df = report_df.selectExpr(
        "'EOF' AS type", "batch_id", "closed_at AS sent_at"
    )
    return PublishResult(union_tables(data_df, markers_df), report_df)


def replay(raw_df: DataFrame, topic: Topic) -> DataFrame:
    """Republish the stored events of every batch and return the messages, numbered by ``seq`` within each batch."""
    events_df = stage(raw_df).filter("batch_id IS NOT NULL")
    payloads_df = events_df.selectExpr(
        "batch_id", "event_id", "scraped_at", f"{build_data_payload()} AS payload"
    )
    numbered_df = materialize(
        with_running_aggregates(
            payloads_df, ["batch_id"], ["event_id"], sent_before=total("1")
        )
    )
    data_df = numbered_df.selectExpr(
        "batch_id", "sent_before + 1 AS seq", "'DATA' AS type", "event_id", "payload"
    )
    markers_df = numbered_df.groupBy("batch_id").agg(
        *aliased_columns(
            seq="count(*) + 1",
            type="'EOF'",
            payload=build_marker_payload("max(scraped_at)"),
        )
    )
    topic.send(data_df)
    topic.send(markers_df)
    return union_tables(data_df, markers_df)
