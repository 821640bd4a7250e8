"""Price facts: one row per event, flagged as a deal if it has the minimum price for its product and month."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from pricetide.functions import clock, aliased_columns, quoted
from pricetide.functions.prices import unit_price
from pricetide.operators.joins import skew_aware_join, materialize_unless_small

FACTS = (
    "fact_id STRING, date_key INT, time_key INT, product_key STRING, sale_price INT, pack_quantity INT, "
    "unit_price DECIMAL(12, 2), is_lowest_in_month BOOLEAN, scraped_at TIMESTAMP_NTZ, event_id BIGINT"
)
PRODUCT_MONTH_KEYS = ("product_key", "month_key")
MONTH_KEY = clock.month_key("scraped_at")
IS_MONTHLY_MIN_PRICE = "coalesce(sale_price = month_floor, false)"


def build_price_snapshots(
    staged: DataFrame, id_prefix: str = "", carry: Sequence[str] = ()
) -> DataFrame:
    """Build fact rows without the deal flag, including the extra columns in ``carry``.

    ``id_prefix`` prevents fact id collisions between sources whose event ids may overlap.
    """
    return staged.selectExpr(
        f"md5(concat_ws('', {quoted(id_prefix)}, event_id, {clock.format_timestamp('scraped_at')})) AS fact_id",
        f"{clock.date_key('scraped_at')} AS date_key",
        f"{clock.time_key('scraped_at')} AS time_key",
        "product_id AS product_key",
        "sale_price",
        "pack_quantity",
        f"{unit_price('sale_price', 'pack_quantity')} AS unit_price",
        "scraped_at",
        "event_id",
        *carry,
    )


def get_latest_corrections(corrections: DataFrame) -> DataFrame:
    """Return the latest correction for each fact, in the raw event schema."""
    row_number_expr = "row_number() OVER (PARTITION BY id, scraped_at ORDER BY corrected_at DESC, correction_id DESC)"
    ranked = corrections.selectExpr(
        "* EXCEPT (correction_id, corrected_at)", f"{row_number_expr} AS _age"
    )
    return ranked.filter("_age = 1").drop("_age")


def monthly_min_prices(snapshots: DataFrame) -> DataFrame:
    """Return the minimum price (``month_floor``) and row count (``month_facts``) per ``PRODUCT_MONTH_KEYS``.

    Null keys form their own groups.
    """
    by_product_month = snapshots.groupBy(
        "product_key", *aliased_columns(month_key=MONTH_KEY)
    )
    return by_product_month.agg(
        *aliased_columns(month_floor="min(sale_price)", month_facts="count(*)")
    )


def with_monthly_min_price(snapshots: DataFrame, min_prices: DataFrame) -> DataFrame:
    """Join each snapshot to the output of ``monthly_min_prices``, or to a table derived from it."""
    with_month_key = snapshots.selectExpr("*", f"{MONTH_KEY} AS month_key")
    joined = skew_aware_join(
        with_month_key,
        materialize_unless_small(min_prices),
        PRODUCT_MONTH_KEYS,
        "event_id",
        nulls_match=True,
        counts="month_facts",
    )
    return joined.drop("month_key", "month_facts")


def flag_lowest_in_month(snapshots: DataFrame) -> DataFrame:
    """Compute ``is_lowest_in_month`` over the given rows. All ties are flagged; null prices never are."""
    unflagged = snapshots.drop("is_lowest_in_month")
    with_min_price = with_monthly_min_price(unflagged, monthly_min_prices(unflagged))
    return with_min_price.selectExpr(
        "* EXCEPT (month_floor)", f"{IS_MONTHLY_MIN_PRICE} AS is_lowest_in_month"
    )


def is_above_high_water_mark(loaded: DataFrame) -> str:
    """Return a SQL predicate for snapshots newer than every loaded row. It is false if no loaded row has a timestamp."""
    high_water_mark = loaded.selectExpr("STRING(max(scraped_at))").first()[0]
    return (
        f"scraped_at > TIMESTAMP_NTZ '{high_water_mark}'"
        if high_water_mark
        else "false"
    )
