"""Star schema interface for reports, backed by persisted tables or computed on demand from raw events."""

from datetime import date
from functools import cached_property
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast

from pricetide.warehouse.calendar import (
    FIRST_DAY,
    LAST_DAY,
    build_date_dimension,
    build_minute_dimension,
)
from pricetide.warehouse.facts import (
    MONTH_KEY,
    flag_lowest_in_month,
    build_price_snapshots,
)
from pricetide.warehouse.products import current_products, product_variants
from pricetide.warehouse.staging import stage


class Star(Protocol):
    """Fact and dimension tables. ``snapshots`` is ``facts`` without the deal flag, which can be expensive to compute.

    In ``legacy`` mode, ``products`` has one row per product variant instead of one current row per product.
    """

    legacy: bool
    snapshots: DataFrame
    facts: DataFrame
    products: DataFrame
    dates: DataFrame
    minutes: DataFrame

    def in_months(self, condition: Column) -> "Star":
        """Return a copy with the facts filtered by a condition on ``month_key``. Deal flags are unaffected."""


class LiveStar:
    """Non-materialized star schema: each query computes only the tables it uses."""

    def __init__(
        self,
        raw: DataFrame,
        legacy: bool = False,
        first_day: date = FIRST_DAY,
        last_day: date = LAST_DAY,
    ):
        self.legacy = legacy
        self._raw = raw
        self._days = first_day, last_day

    @cached_property
    def _staged(self) -> DataFrame:
        return stage(self._raw)

    @cached_property
    def snapshots(self) -> DataFrame:
        return build_price_snapshots(self._staged)

    @cached_property
    def facts(self) -> DataFrame:
        return flag_lowest_in_month(self.snapshots)

    @cached_property
    def products(self) -> DataFrame:
        return (
            product_variants(self._staged)
            if self.legacy
            else current_products(self._staged)
        )

    @cached_property
    def dates(self) -> DataFrame:
        return build_date_dimension(self._staged.sparkSession, *self._days)

    @cached_property
    def minutes(self) -> DataFrame:
        return build_minute_dimension(self._staged.sparkSession)

    def in_months(self, condition: Column) -> "LiveStar":
        filtered_star = LiveStar(self._raw, self.legacy, *self._days)
        with_month_df = self.snapshots.selectExpr("*", f"{MONTH_KEY} AS month_key")
        filtered_star.snapshots = with_month_df.filter(condition).drop("month_key")
        return filtered_star


def with_dates(facts_df: DataFrame, star: Star) -> DataFrame:
    """Left join the date dimension; its attributes are null for dates outside its range."""
    return facts_df.join(broadcast(star.dates), "date_key", "left")


def with_minutes(facts_df: DataFrame, star: Star) -> DataFrame:
    return facts_df.join(broadcast(star.minutes), "time_key", "left")
