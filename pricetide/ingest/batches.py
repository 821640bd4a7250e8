"""Track batch completion and prevent incomplete batches from loading into the warehouse."""

from time import monotonic, sleep

from pyspark.sql import DataFrame

from pricetide.functions import aliased_columns, quoted
from pricetide.functions.clock import TimestampLike, timestamp_literal
from pricetide.ingest.messages import IS_MARKER
from pricetide.operators.joins import skew_aware_join, materialize_unless_small
from pricetide.sources.tables import Table

IS_DONE = "status = 'DONE'"
GATE_TIMEOUT_SECONDS = 300
GATE_POLL_SECONDS = 10


def build_control_rows(parsed_df: DataFrame) -> DataFrame:
    """Build one control row per batch from parsed EOF markers. The highest-offset marker sets ``completed_at``."""
    markers_by_batch = parsed_df.filter(IS_MARKER).groupBy("batch_id")
    return markers_by_batch.agg(
        *aliased_columns(
            status="'DONE'", completed_at="max_by(received_at, msg_offset)"
        )
    )


def get_completed_batches(control_df: DataFrame) -> DataFrame:
    """Return ``batch_id`` and ``completed_at`` for completed batches."""
    return control_df.filter(IS_DONE).selectExpr("batch_id", "completed_at")


def filter_completed_batch_events(
    staged_df: DataFrame,
    control_df: DataFrame,
    since: TimestampLike | None = None,
    until: TimestampLike | None = None,
) -> DataFrame:
    """Return the events that belong to completed batches.

    An event becomes eligible once both it and its batch's EOF marker have landed. ``since`` and ``until`` filter on
    that time, so consecutive incremental runs process every event exactly once, including late arrivals.
    """
    completed_df = get_completed_batches(control_df)
    if until:
        staged_df = staged_df.filter(f"consumed_at < {timestamp_literal(until)}")
        completed_df = completed_df.filter(f"completed_at < {timestamp_literal(until)}")
    eligible_df = skew_aware_join(
        staged_df,
        materialize_unless_small(completed_df),
        ["batch_id"],
        spread_by="event_id",
        how="inner",
    )
    if since:
        eligible_df = eligible_df.filter(
            f"greatest(consumed_at, completed_at) >= {timestamp_literal(since)}"
        )
    return eligible_df.drop("completed_at")


def wait_for_batch(
    control_table: Table,
    batch_id: str,
    timeout_seconds: float = GATE_TIMEOUT_SECONDS,
    poll_seconds: float = GATE_POLL_SECONDS,
) -> None:
    """Poll until the batch completes. Raise ``TimeoutError`` if its EOF marker does not arrive in time."""
    deadline = monotonic() + timeout_seconds
    while (
        get_completed_batches(control_table.read())
        .filter(f"batch_id = {quoted(batch_id)}")
        .isEmpty()
    ):
        if monotonic() >= deadline:
            raise TimeoutError(
                f"batch {batch_id} was not done within {timeout_seconds} seconds"
            )
        sleep(poll_seconds)


def get_latest_completed_batch_id(
    raw_df: DataFrame, control_df: DataFrame
) -> str | None:
    """Return the ID of the most recently completed batch that has raw rows."""
    nonempty_batches_df = get_completed_batches(control_df).join(
        raw_df.select("batch_id").distinct(), "batch_id"
    )
    latest = nonempty_batches_df.orderBy(
        ["completed_at", "batch_id"], ascending=False
    ).first()
    return latest["batch_id"] if latest else None


def get_batch_rows(
    raw_df: DataFrame, control_df: DataFrame, batch_id: str | None = None
) -> DataFrame:
    """Return the raw rows of a batch, by default the latest completed one. The ID filter is pushed down to both scans."""
    if batch_id is None:
        batch_id = get_latest_completed_batch_id(raw_df, control_df)
    batch_filter = "false" if batch_id is None else f"batch_id = {quoted(batch_id)}"
    completed_at = (
        control_df.filter(batch_filter).selectExpr("max(completed_at)").scalar()
    )
    batch_df = raw_df.filter(batch_filter)
    batch_df = batch_df.selectExpr(
        "id",
        "batch_id",
        "product_id",
        "product_name",
        "sale_price",
        "scraped_at",
        "raw_data",
    )
    return batch_df.withColumn("completed_at", completed_at)
