"""Test that queries expressible in SQL match their SQL specifications exactly on edge-case data."""

import pytest

from pricetide.cli import discover_queries
from pricetide.specification import get_specification_sql
from tests.comparison import assert_same_table, run_sql

QUERIES = discover_queries()
# These queries have no single correct result or cannot be expressed in SQL, so they are tested separately.
QUERIES_WITHOUT_SPECIFICATION = {
    "alert_delivery",
    "approx_most_seen_products",
    "approx_products_seen",
    "approx_unit_price_quantiles",
    "learn_buy_or_wait",
    "learn_discount_segments",
    "learn_missing_brand",
    "learn_next_price",
    "market_price_index",
}


@pytest.mark.parametrize(
    "name", ["dim_product_current", "dim_product_history", "listing_identity_groups"]
)
def test_small_table_code_paths_match_specification(spark, odd_data, name):
    assert_same_table(
        QUERIES[name](spark, odd_data),
        run_sql(odd_data, get_specification_sql(QUERIES[name])),
    )
