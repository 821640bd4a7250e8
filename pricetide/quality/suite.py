"""Data quality checks for the raw table and the star schema."""

from pyspark.sql import DataFrame

from pricetide.functions import aliased_columns
from pricetide.functions.clock import TimestampLike, timestamp_literal
from pricetide.operators.joins import (
    skew_aware_join,
    materialize_unless_small,
    union_tables,
)
from pricetide.quality.checks import Check, known_in, not_null, unique
from pricetide.warehouse.facts import (
    MONTH_KEY,
    PRODUCT_MONTH_KEYS,
    monthly_min_prices,
    with_monthly_min_price,
)
from pricetide.warehouse.products import ATTRIBUTES
from pricetide.warehouse.star import Star

_PRICE_NOT_POSITIVE = "sale_price <= 0"


def build_warehouse_checks(
    raw: DataFrame, star: Star, now: TimestampLike | None = None
) -> dict[str, Check]:
    """Return all checks keyed by name. ``now`` defaults to the session's current local timestamp."""
    facts = star.facts
    products = star.products
    dates = star.dates
    minutes = star.minutes
    checks = {
        "raw_product_id_not_null": not_null(raw, "product_id"),
        "raw_sale_price_not_null": not_null(raw, "sale_price"),
        "fact_product_known": known_in(facts, products, "product_key"),
        "fact_date_known": known_in(facts, dates, "date_key"),
        "fact_time_known": known_in(facts, minutes, "time_key"),
        "price_positive": Check(facts, _PRICE_NOT_POSITIVE),
        "time_in_past": Check(facts, _is_in_future(now)),
        "lowest_flag": Check(find_stale_deals(facts)),
    }
    for key, table in {
        "fact_id": facts,
        "product_key": products,
        "date_key": dates,
        "time_key": minutes,
    }.items():
        checks[f"{key}_not_null"] = not_null(table, key)
        checks[f"{key}_unique"] = unique(table, key)
    return checks


def find_stale_deals(facts: DataFrame) -> DataFrame:
    """Return facts flagged as deals but priced above their product's monthly minimum, ``month_floor``."""
    valid_facts = facts.filter("product_key IS NOT NULL AND scraped_at IS NOT NULL")
    deals = with_monthly_min_price(
        valid_facts.filter("is_lowest_in_month"), monthly_min_prices(valid_facts)
    )
    return deals.filter("sale_price > month_floor")


def find_stale_deals_across_loads(snapshots: DataFrame) -> DataFrame:
    """Return the deals ``find_stale_deals`` would report if flags were computed separately per ``load_number``."""
    valid_snapshots = snapshots.filter(
        "product_key IS NOT NULL AND scraped_at IS NOT NULL"
    )
    valid_snapshots = valid_snapshots.selectExpr("*", f"{MONTH_KEY} AS month_key")
    join_keys = [*PRODUCT_MONTH_KEYS, "load_number"]
    load_stats = valid_snapshots.groupBy(*join_keys).agg(
        *aliased_columns(load_floor="min(sale_price)", facts="count(*)")
    )
    min_prices = load_stats.selectExpr(
        "*",
        f"min(load_floor) OVER (PARTITION BY {', '.join(PRODUCT_MONTH_KEYS)}) AS month_floor",
    )
    joined = skew_aware_join(
        valid_snapshots,
        materialize_unless_small(min_prices),
        join_keys,
        spread_by="event_id",
        how="inner",
        counts="facts",
    )
    stale_deals = joined.filter("sale_price = load_floor AND load_floor > month_floor")
    return stale_deals.drop("month_key", "load_floor", "facts")


def find_row_rule_violations(
    staged: DataFrame, now: TimestampLike | None = None
) -> DataFrame:
    """Return one row per event and violated rule."""
    rules = {
        "product_id_null": "product_id IS NULL",
        "sale_price_null": "sale_price IS NULL",
        "price_not_positive": _PRICE_NOT_POSITIVE,
        "time_in_future": _is_in_future(now),
        "pack_unreadable": "pack_quantity IS NULL",
        "pack_zero": "pack_quantity = 0",
    }
    violation_exprs = ", ".join(
        f"IF({predicate}, '{rule}', NULL)" for rule, predicate in rules.items()
    )
    rule_results = staged.selectExpr(
        "event_id AS id",
        f"explode(array({violation_exprs})) AS rule",
        "product_id",
        "sale_price",
        "scraped_at",
    )
    return rule_results.filter("rule IS NOT NULL")


def find_ambiguous_products(staged: DataFrame) -> DataFrame:
    """Return products with multiple variants, their distinct attribute counts, and the extra rows from join fan-out."""
    variants = (
        staged.filter("product_id IS NOT NULL")
        .groupBy(*aliased_columns(product_key="product_id"), *ATTRIBUTES)
        .count()
    )
    columns_by_alias = {
        "names": "product_name",
        "brands": "brand",
        "units": "unit",
        "links": "product_link",
    }
    products = variants.groupBy("product_key").agg(
        *aliased_columns(
            variants="count(*)",
            **{
                alias: f"count(DISTINCT {column}) + INT(bool_or({column} IS NULL))"
                for alias, column in columns_by_alias.items()
            },
            facts="sum(count)",
        )
    )
    return products.filter("variants > 1").selectExpr(
        "*", "facts * (variants - 1) AS extra_report_rows"
    )


def find_missing_dimension_keys(
    facts: DataFrame, products: DataFrame, dates: DataFrame, minutes: DataFrame
) -> DataFrame:
    """Return the foreign keys missing from their dimension, with the fact count and first ID for each."""
    dimensions = {
        "product": (products, "product_key"),
        "date": (dates, "date_key"),
        "time": (minutes, "time_key"),
    }
    missing_keys = (
        known_in(facts, table, key).failing_rows.selectExpr(
            f"'{name}' AS dimension",
            f"STRING({key}) AS missing_key",
            "facts",
            "first_id",
        )
        for name, (table, key) in dimensions.items()
    )
    return union_tables(*missing_keys)


def _is_in_future(now: TimestampLike | None) -> str:
    return f"scraped_at > {timestamp_literal(now) if now else 'localtimestamp()'}"
