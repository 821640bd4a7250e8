"""Audits of scraper batches against the scheduler log, which may contain duplicate rows."""

from pyspark.sql import DataFrame

from pricetide.functions import clock, aliased_columns
from pricetide.ingest.batches import (
    GATE_TIMEOUT_SECONDS,
    IS_DONE,
    get_completed_batches,
)
from pricetide.ingest.messages import EVENT_KEYS
from pricetide.operators.joins import skew_aware_join, union_tables
from pricetide.operators.ordered import (
    running_max,
    running_min,
    with_running_aggregates_by_tick,
)
from pricetide.sources.scratch import materialize

_TICK_INTERVAL = "INTERVAL 15 MINUTES"


def audit_batch_timeouts(
    runs: DataFrame, control: DataFrame, timeout_seconds: int = GATE_TIMEOUT_SECONDS
) -> DataFrame:
    """Report whether each logged batch's completion marker landed within the timeout after its last attempt."""
    batches = runs.groupBy("batch_id").agg(
        *aliased_columns(
            tries="INT(count(DISTINCT try_number))",
            published_at="max_by(finished_at, try_number)",
        )
    )
    wait_times = batches.join(get_completed_batches(control), "batch_id", "left")
    wait_times = wait_times.selectExpr(
        "*", f"{clock.micros_between('published_at', 'completed_at')} AS wait_micros"
    )
    outcome = f"""
        CASE WHEN published_at IS NULL THEN 'not_published'
             WHEN completed_at IS NULL THEN 'never_done'
             WHEN wait_micros <= {timeout_seconds:d} * 1000000L THEN 'passed'
             ELSE 'timed_out' END"""
    return wait_times.selectExpr(
        "batch_id", "tries", "published_at", f"{outcome} AS outcome", "wait_micros"
    )


def reconcile_batch_counts(
    runs: DataFrame, raw: DataFrame, control: DataFrame
) -> DataFrame:
    """Compare the scraper's reported sent count with the landed message count for every batch in any of the inputs."""
    attempts = runs.selectExpr("batch_id", "try_number", "messages_sent").distinct()
    messages = skew_aware_join(
        raw.filter("batch_id IS NOT NULL"),
        get_completed_batches(control),
        ["batch_id"],
        spread_by="id",
    )
    events = messages.groupBy(*EVENT_KEYS).agg(
        *aliased_columns(copies="count(*)", late="count_if(consumed_at > completed_at)")
    )
    combined = union_tables(
        attempts, events.selectExpr("batch_id", "copies", "late"), control
    )
    batch_counts = combined.groupBy("batch_id").agg(
        *aliased_columns(
            sent="IF(count(messages_sent) = count(try_number), sum(messages_sent), NULL)",
            landed="coalesce(sum(copies), 0)",
            landed_distinct="count(copies)",
            is_done=f"count_if({IS_DONE}) > 0",
            landed_after_done="coalesce(sum(late), 0)",
        )
    )
    verdict = """
        CASE WHEN sent IS NULL THEN 'unknown'
             WHEN landed_distinct < sent THEN 'short'
             WHEN landed_distinct = sent THEN 'complete'
             ELSE 'excess' END"""
    return batch_counts.selectExpr("*", f"{verdict} AS verdict")


def find_schedule_gaps(runs: DataFrame, control: DataFrame) -> DataFrame:
    """Find ranges of consecutive 15-minute ticks with no completed batch, between the first and last logged tick."""
    scheduled_runs = runs.filter("scheduled_at IS NOT NULL")
    batches = scheduled_runs.selectExpr(
        "batch_id", f"{clock.quarter_hour('scheduled_at')} AS tick"
    ).distinct()
    batches = materialize(
        batches.join(get_completed_batches(control), "batch_id", "left")
    )
    ticks = batches.groupBy("tick").agg(
        *aliased_columns(is_served="count(completed_at) > 0")
    )

    # Assign each logged tick to the gap starting after the previous completed tick, or at the first tick if there is none.
    tick_history = with_running_aggregates_by_tick(
        ticks,
        "tick",
        last_served=running_max("IF(is_served, tick, NULL)"),
        start=running_min("tick"),
    )
    gap_ranges = tick_history.selectExpr(
        "tick",
        f"coalesce(last_served + {_TICK_INTERVAL}, start, tick) AS first_tick",
        f"IF(is_served, tick - {_TICK_INTERVAL}, tick) AS last_tick",
    )
    gap_ranges = materialize(gap_ranges.filter("first_tick <= last_tick"))
    failed_batches = skew_aware_join(
        batches,
        gap_ranges.filter("tick = last_tick"),
        ["tick"],
        spread_by="batch_id",
        how="inner",
    )
    gap_rows = union_tables(gap_ranges, failed_batches)
    return gap_rows.groupBy("first_tick").agg(
        *aliased_columns(
            last_tick="max(last_tick)",
            ticks=f"(max(last_tick) - first_tick) DIV {_TICK_INTERVAL} + 1",
            failed_batches="count(DISTINCT batch_id)",
        )
    )
