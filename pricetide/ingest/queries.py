"""Ingestion jobs that run on a folder of input tables. All writes go to scratch storage."""

import logging

from pyspark.sql import DataFrame, SparkSession

from pricetide import schemas
from pricetide.ingest import batches, messages, producer, search
from pricetide.sources.archive import Archive
from pricetide.sources.landing import BatchControl
from pricetide.sources.scratch import materialize, scratch_path
from pricetide.sources.tables import Table
from pricetide.sources.topics import FolderTopic

log = logging.getLogger(__name__)


def publish_price_batches(
    spark: SparkSession, folder: str, batch_id: str | None = None
) -> DataFrame:
    """Publish the search responses for one or all batches and return the published messages."""
    topic = FolderTopic(spark, scratch_path(spark, "topic"))
    return producer.publish(
        Archive(spark, folder).search_responses, topic, batch_id
    ).messages


def replay_raw_as_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the raw table and return the published messages."""
    return producer.replay(
        Archive(spark, folder).raw_events,
        FolderTopic(spark, scratch_path(spark, "topic")),
    )


def normalize_search_results(
    spark: SparkSession, folder: str, first: int = search.TOP_RESULTS
) -> DataFrame:
    """Write the top results of each search as product rows, quarantine invalid items, and return both."""
    archive = Archive(spark, folder)
    results_table = search.SearchResults(spark, scratch_path(spark, "search-results"))
    results_table.replace(
        search.normalize_results(archive.search_responses, archive.marketplaces, first)
    )
    return results_table.read()


def search_yield_by_keyword(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize search outcomes by host and keyword."""
    return search.compute_search_yield(Archive(spark, folder).search_responses)


def parse_pack_quantity(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the pack size from each distinct title in the search results."""
    return search.extract_pack_sizes(Archive(spark, folder).search_responses)


def decode_price_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Decode each message in the topic into a typed row with its route."""
    return messages.decode(Archive(spark, folder).messages)


def message_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Write invalid messages to the quarantine table and log the counts by rejection reason."""
    quarantine_table = Table(
        spark, scratch_path(spark, "quarantine"), schemas.QUARANTINE
    )
    quarantine_table.replace(
        messages.rejected(messages.parse_messages(Archive(spark, folder).messages))
    )
    quarantined_df = quarantine_table.read()
    log.info(
        "quarantined messages: %s",
        dict(quarantined_df.groupBy("reason").count().collect()),
    )
    return quarantined_df


def batch_control_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the topic's EOF markers into a copy of the control table and report the action taken for each batch."""
    archive = Archive(spark, folder)
    control_table = BatchControl(spark, scratch_path(spark, "batch-control"))
    control_table.replace(archive.batch_control)
    updates_df = materialize(
        batches.build_control_rows(messages.parse_messages(archive.messages))
    )
    control_table.upsert(updates_df)
    return (
        control_table.read()
        .join(
            archive.batch_control.selectExpr("batch_id", "true AS was_stored"),
            "batch_id",
            "left",
        )
        .join(
            updates_df.selectExpr("batch_id", "true AS was_closed"), "batch_id", "left"
        )
        .selectExpr(
            *control_table.columns,
            "IF(was_closed, IF(was_stored, 'updated', 'inserted'), 'kept') AS action"
        )
    )


def latest_batch_lookup(
    spark: SparkSession, folder: str, batch_id: str | None = None
) -> DataFrame:
    """Return the raw rows of a batch, by default the latest completed one."""
    archive = Archive(spark, folder)
    return batches.get_batch_rows(archive.raw_events, archive.batch_control, batch_id)
