"""Compare sketch estimates and the price index with exact results."""

import numpy as np
import pytest

from pricetide.analytics import queries, sketches
from pricetide.analytics.market_index import price_index
from pricetide.analytics.observations import observations
from pricetide.specification import with_shared_definitions
from tests.comparison import run_sql
from tests.frames import make_raw_event, make_raw_df


def run_exact_query(data_dir: str, sql: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in run_sql(data_dir, with_shared_definitions(sql)).to_pylist()
    ]


def test_approx_products_seen_is_close_to_exact_counts(spark, odd_data):
    sql = """
        SELECT grain, date_trunc(grain, scraped_at)::DATE, host, count(*), count(DISTINCT product_id)
        FROM (SELECT *, unnest(['day', 'month']) AS grain FROM staged)
        WHERE product_id IS NOT NULL AND scraped_at IS NOT NULL GROUP BY ALL"""
    expected = {row[:3]: row[3:] for row in run_exact_query(odd_data, sql)}
    actual = {
        row[:3]: row[3:]
        for row in queries.approx_products_seen(spark, odd_data).collect()
    }
    assert actual.keys() == expected.keys()
    for key, (snapshot_count, product_count) in expected.items():
        assert actual[key] == (snapshot_count, pytest.approx(product_count, rel=0.05))


def test_high_cardinality_estimates_are_within_five_percent(spark):
    staged = spark.range(400_000).selectExpr(
        "STRING(id % 300000) AS product_id",
        "TIMESTAMP_NTZ '2026-03-01' + make_dt_interval(INT(id DIV 200000)) AS scraped_at",
        "'https://shop.example/' AS product_link",
    )
    actual = sketches.products_seen(
        sketches.build_daily_product_sketches(staged)
    ).collect()
    assert sorted(row.products_estimate for row in actual) == pytest.approx(
        [200_000, 200_000, 300_000], rel=0.05
    )


def test_price_quantiles_are_within_rank_error(spark, odd_data):
    sql = """
        SELECT brand, scrape_month, list(unit_price) FROM snapshots
        WHERE unit_price > 0 AND scraped_at IS NOT NULL GROUP BY ALL"""
    expected = {
        (brand, month): prices
        for brand, month, prices in run_exact_query(odd_data, sql)
    }
    actual = queries.approx_unit_price_quantiles(spark, odd_data).collect()
    assert len(actual) == len(expected)
    for row in actual:
        prices = np.array(expected[row.brand, row.month])
        assert row.snapshots == len(prices)
        for quantile, estimate in [(0.1, row.p10), (0.5, row.p50), (0.9, row.p90)]:
            assert estimate in prices
            assert (
                (prices < estimate).mean() - 0.01
                <= quantile
                <= (prices <= estimate).mean() + 0.01
            )


def test_finds_frequent_products_when_cardinality_exceeds_sketch_capacity(spark):
    product_expr = "IF(id % 3 = 0, '', IF(id % 480 = 1, 'common', IF(id % 1020 = 2, 'rare', STRING(id)))) AS product_id"
    raw = (
        spark.range(0, 600_000, numPartitions=7)
        .selectExpr(product_expr)
        .union(spark.sql("SELECT NULL"))
    )
    actual = {
        row.product_id: (row.rows_estimate, row.total_rows)
        for row in sketches.find_frequent_products(raw).collect()
    }
    assert actual == {
        "": (pytest.approx(200_000, abs=600), 600_000),
        "common": (pytest.approx(1250, abs=600), 600_000),
    }
    assert (
        sketches.find_frequent_products(raw.filter("product_id IS NULL")).collect()
        == []
    )


def test_price_index_matches_least_squares_solution(spark, odd_data):
    products, days, prices = zip(
        *run_exact_query(odd_data, "SELECT * FROM daily_prices")
    )
    product_idx, day_idx = (
        np.unique(values, return_inverse=True)[1] for values in (products, days)
    )
    design_matrix = np.hstack(
        [
            np.eye(day_idx.max() + 1)[day_idx, 1:],
            np.eye(product_idx.max() + 1)[product_idx],
        ]
    )
    day_effects = [
        0,
        *np.linalg.lstsq(design_matrix, np.log(prices))[0][: day_idx.max()],
    ]

    actual = queries.market_price_index(spark, odd_data).orderBy("date_day").collect()
    assert [row.products for row in actual] == np.bincount(day_idx).tolist()
    assert [row.price_index for row in actual] == pytest.approx(
        100 * np.exp(day_effects), rel=1e-9
    )


def test_price_index_is_null_for_days_without_shared_products(spark):
    events = (
        make_raw_event(1, "p", 100, "2026-03-01"),
        make_raw_event(2, "p", 80, "2026-03-02"),
        make_raw_event(3, "q"),
    )
    actual = (
        price_index(observations(make_raw_df(spark, *events)))
        .orderBy("date_day")
        .collect()
    )
    assert [row.price_index for row in actual] == [100, pytest.approx(80), None]
    assert price_index(observations(make_raw_df(spark))).collect() == []
