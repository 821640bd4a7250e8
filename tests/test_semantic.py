from datetime import date, datetime

import pytest

from pricetide.semantic.filters import Filter
from pricetide.semantic.metrics import (
    metric_query,
    metrics_for_all_dimension_rows,
    unified_view,
)
from pricetide.semantic.model import DIMENSIONS, MEASURES
from pricetide.semantic.rollup import DailyRollup
from pricetide.sources.archive import Archive
from pricetide.warehouse.star import LiveStar
from tests.comparison import assert_same_table
from tests.frames import make_raw_event, make_raw_df, rows_of


@pytest.fixture
def star(spark):
    events = (
        make_raw_event(1, "p", 100, "2026-03-31 23:59:59", brand="Old"),
        make_raw_event(2, "p", 300, "2026-04-04 09:00", brand="A", pack_quantity=2),
        make_raw_event(3, "p", 200, "2026-04-06 09:00", brand="A", pack_quantity=0),
        make_raw_event(4, "q", 50, "2026-04-06 13:00", brand="O'B"),
        make_raw_event(5, "r", None, "2026-04-06 13:00"),
    )
    return LiveStar(make_raw_df(spark, *events))


@pytest.mark.parametrize(
    ("question", "expected"),
    [
        (
            {
                "measures": [
                    "count",
                    "average_sale_price",
                    "average_unit_price",
                    "deals_count",
                ]
            },
            [(5, 162.5, 100, 3)],
        ),
        (
            {"dimensions": ["brand"], "order_by": ["-brand"]},
            [("O'B",), ("A",), (None,)],
        ),
        (
            {
                "measures": ["count"],
                "dimensions": ["brand"],
                "order_by": ["count"],
                "limit": 2,
            },
            [("O'B", 1), (None, 1)],
        ),
        ({"measures": ["count"], "filters": [Filter("brand", "!=", "O'B")]}, [(4,)]),
        ({"measures": ["count"], "filters": [Filter("brand", "=", "nobody")]}, [(0,)]),
        (
            {
                "measures": ["count"],
                "filters": [Filter("date_day", ">=", date(2026, 4, 6))],
            },
            [(3,)],
        ),
        (
            {
                "measures": ["count"],
                "filters": [
                    Filter("scraped_at", "within_days", ["2026-03-01", "2026-03-31"])
                ],
            },
            [(1,)],
        ),
        (
            {
                "measures": ["products"],
                "filters": [Filter("is_lowest_in_month", "=", True)],
            },
            [(2,)],
        ),
        (
            {"dimensions": ["brand"], "filters": [Filter("deals_count", ">", 1)]},
            [("A",)],
        ),
        (
            {
                "measures": ["min_sale_price"],
                "dimensions": ["date_day"],
                "time_grain": "quarter",
                "limit": 5,
            },
            [(datetime(2026, 1, 1), 100), (datetime(2026, 4, 1), 50)],
        ),
    ],
)
def test_metric_query_returns_expected_rows(star, question, expected):
    assert [tuple(row) for row in metric_query(star, **question).collect()] == expected


@pytest.mark.parametrize(
    "question",
    [
        {},
        {"measures": ["profit"]},
        {"dimensions": ["product_key"]},
        {"measures": ["count", "count"]},
        {"measures": ["count"], "order_by": ["brand"]},
        {"measures": ["count"], "time_grain": "day"},
        {"dimensions": ["scraped_at"], "time_grain": "decade"},
    ],
)
def test_invalid_metric_queries_are_rejected(star, question):
    with pytest.raises(ValueError):
        metric_query(star, **question)


@pytest.mark.parametrize(("member", "operator"), [("colour", "="), ("brand", "like")])
def test_invalid_filters_are_rejected(member, operator):
    with pytest.raises(ValueError, match="unknown"):
        Filter(member, operator, "x")


def test_grouping_by_all_dimensions_matches_unified_view(spark, as_at_scale, odd_data):
    star = LiveStar(Archive(spark, odd_data).raw_events)
    assert rows_of(metric_query(star, ["count"], DIMENSIONS)) == rows_of(
        unified_view(star).groupBy(*DIMENSIONS).count()
    )


def test_metric_query_prunes_unused_columns_and_joins(spark, small_data, capsys):
    metric_query(
        LiveStar(Archive(spark, small_data).raw_events), ["min_sale_price"]
    ).explain()
    plan = capsys.readouterr().out
    assert "ReadSchema: struct<sale_price:int>" in plan and "Join" not in plan


def test_products_without_facts_are_listed(star):
    star.snapshots = star.snapshots.filter("product_key = 'q'")
    metrics_df = metrics_for_all_dimension_rows(
        star, "products", ["count", "min_sale_price"]
    )
    assert rows_of(metrics_df, "product_key", "count", "min_sale_price") == [
        ("p", 0, None),
        ("q", 1, 50),
        ("r", 0, None),
    ]


def test_rollup_matches_fact_table_after_repeated_refresh(spark, odd_data, tmp_path):
    star = LiveStar(Archive(spark, odd_data).raw_events)
    rollup = DailyRollup(spark, str(tmp_path))
    for refresh_id in (0, 1, 1, 2):
        rollup.refresh(
            star.snapshots.filter(f"pmod(hash(event_id), 3) = {refresh_id}"), refresh_id
        )
    expected_df = metric_query(star, list(MEASURES), ["scraped_at"], time_grain="week")
    assert_same_table(
        rollup.metrics(list(MEASURES), "week"),
        expected_df.withColumnRenamed("scraped_at", "period_start").toArrow(),
    )
