"""Test that cost scales with the query or micro-batch rather than the history, and that hot keys cause no task skew."""

from datetime import datetime, timedelta
from statistics import median

import pytest

from pricetide import schemas
from pricetide.operators.joins import (
    salted_many_to_many_join,
    join_on,
    with_group_aggregates,
)
from pricetide.quality.queries import check_lowest_flag
from pricetide.semantic.model import DIMENSIONS
from pricetide.semantic.queries import floor_board
from pricetide.streaming.alerts import NewFloorAlerts
from pricetide.streaming.consumer import CatchUpConsumer
from pricetide.streaming.live_tables import LatestPrices
from pricetide.streaming.relays import BatchRelease
from tests.frames import make_df, make_raw_event, make_raw_df, rows_of
from tests.odd_rows import as_json
from tests.work import max_shuffle_rows_per_task, output_rows_per_task, work_done

FACTS_PER_MONTH = 20_000
START = datetime(2026, 7, 1)


@pytest.mark.parametrize(
    ("query", "passes"), [(check_lowest_flag, 4), (floor_board, 3)]
)
def test_reports_limit_raw_table_scans(spark, as_at_scale, tmp_path, query, passes):
    events = [
        make_raw_event(
            event_id, price=9000 - event_id, scraped=f"2026-05-{10 + event_id // 500}"
        )
        for event_id in range(5000)
    ]
    make_raw_df(spark, *events).coalesce(1).write.parquet(
        f"{tmp_path}/raw_price_events.parquet"
    )
    with work_done(spark) as metrics:
        assert query(spark, str(tmp_path)).collect()
    assert metrics.rows_read < (passes + 1) * len(events)


def quarter_hour_of_messages(spark, tick: int):
    """Build 20 price messages for a new batch and the previous batch's EOF marker. Prices decrease with each tick."""
    now = START + timedelta(minutes=15 * tick)
    batch_id, previous_batch_id = (
        f"price_{time:%Y%m%dT%H%M%S}_1" for time in (now, now - timedelta(minutes=15))
    )
    price_fields = {
        "type": "DATA",
        "batch_id": batch_id,
        "product_name": "n",
        "sale_price": 999 - tick,
        "scraped_at": str(now),
    }
    payloads = [
        as_json(product_id=str(product_id), **price_fields) for product_id in range(20)
    ]
    payloads.append(as_json(type="EOF", batch_id=previous_batch_id))
    return make_df(
        spark,
        schemas.MESSAGES,
        [(100 * tick + i, now, payload) for i, payload in enumerate(payloads)],
    )


@pytest.mark.parametrize(
    ("kind", "ticks"),
    [
        (CatchUpConsumer, 50),
        (BatchRelease, 24),
        (NewFloorAlerts, 24),
        (LatestPrices, 24),
    ],
)
def test_micro_batch_cost_does_not_grow_with_history(spark, tmp_path, kind, ticks):
    job = kind(spark, str(tmp_path))
    batch_metrics = []
    for tick in range(ticks):
        with work_done(spark) as metrics:
            job.write(
                job.transform(quarter_hour_of_messages(spark, tick).coalesce(1)), tick
            )
        batch_metrics.append(metrics)
    for metric_name in ("rows_read", "rows_written"):
        early_median, late_median = (
            median(getattr(metrics, metric_name) for metrics in sample)
            for sample in (batch_metrics[1:9], batch_metrics[-8:])
        )
        assert late_median <= 1.3 * early_median


def test_relay_removes_released_prices_from_buffer(spark, tmp_path):
    job = BatchRelease(spark, str(tmp_path))
    for tick in range(3):
        job.write(job.transform(quarter_hour_of_messages(spark, tick)), tick)
    assert (job.held.read().count(), job.output.read().count()) == (20, 40)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_splits_key_skewed_on_both_sides(spark, as_at_scale, how):
    key_expr = "CASE WHEN id < 100 THEN 0 WHEN id >= 150 THEN id END AS key"
    left_df = spark.range(170).selectExpr(key_expr, "id AS one")
    right_df = spark.range(160).selectExpr(key_expr, "id AS other")
    joined_df = salted_many_to_many_join(
        left_df, right_df, ["key"], "one", "other", how
    )
    assert rows_of(joined_df) == rows_of(join_on(left_df, right_df, ["key"], how))
    assert max(output_rows_per_task(joined_df)) < 4000


def test_filtered_out_hot_key_does_not_cause_shuffle_skew(spark, as_at_scale):
    df = spark.range(2000).selectExpr("id", "IF(id < 20, id DIV 2, -1) AS key")
    pairs_df = with_group_aggregates(df, ["key"], "id", "group_size = 2")
    assert max_shuffle_rows_per_task(pairs_df) < 800
    assert rows_of(pairs_df, "id") == rows_of(spark.range(20))
