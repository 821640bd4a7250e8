"""A daily rollup per product, used to compute measures without scanning the fact table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pricetide.functions import clock, aliased_columns
from pricetide.operators.joins import union_tables
from pricetide.semantic.model import (
    MEASURES,
    PARTIAL_AGGREGATES,
    validate_names,
    build_final_aggregates,
)
from pricetide.sources.partitions import Partitioning
from pricetide.sources.tables import KeyedTable

DAILY_ROLLUP = (
    "product_key STRING, date_day DATE, snapshots BIGINT, deals_count BIGINT, priced BIGINT, sale_price_sum BIGINT, "
    "min_sale_price INT, unit_priced BIGINT, unit_price_sum DECIMAL(22, 2), min_unit_price DECIMAL(12, 2), "
    "refresh BIGINT"
)

_MONTH_KEY = clock.month_key("date_day")
_PRODUCT_MONTH_WINDOW = "OVER (PARTITION BY product_key, month_key)"


class DailyRollup(KeyedTable):
    """Stores partial aggregates for all measures, and the number of the last refresh that added to each row."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark,
            path,
            DAILY_ROLLUP,
            ["product_key", "date_day"],
            Partitioning("in_month", _MONTH_KEY),
        )

    def refresh(self, snapshots: DataFrame, number: int) -> None:
        """Merge previously unloaded snapshots into the rollup, rewriting only the affected month partitions.

        ``number`` must increase with each new refresh. Retrying a refresh with the same number is idempotent.
        """
        # Count every price as a deal initially, then exclude those above the daily minimum and the monthly minimum.
        agg_exprs = {
            **PARTIAL_AGGREGATES,
            "deals_count": PARTIAL_AGGREGATES["priced"],
            "refresh": f"{number:d}L",
        }
        grouped_by_price = snapshots.groupBy(
            "product_key",
            "sale_price",
            *aliased_columns(date_day=clock.day_of("scraped_at")),
        )
        grouped_by_day = grouped_by_price.agg(*aliased_columns(**agg_exprs)).groupBy(
            "product_key", "date_day"
        )
        daily_partials = grouped_by_day.agg(
            *aliased_columns(
                **_partial_merge_exprs("coalesce(min_by(deals_count, sale_price), 0)")
            )
        )
        self.merge(
            _settled(daily_partials.selectExpr("*", f"{_MONTH_KEY} AS month_key")),
            _merge_idempotently,
        )

    def metrics(self, measures: Sequence[str], time_grain: str = "day") -> DataFrame:
        """Compute measures per ``period_start`` at a daily or coarser grain."""
        validate_names("measure", measures, MEASURES)
        validate_names("time grain", [time_grain], clock.GRAINS[1:])
        grouped_by_period = self.read().groupBy(
            *aliased_columns(period_start=clock.period_start("date_day", time_grain))
        )
        return grouped_by_period.agg(*build_final_aggregates(measures))


def _merge_idempotently(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge incoming daily aggregates, skipping any product and month where their refresh was already applied."""
    combined = union_tables(
        stored.selectExpr("*", "refresh AS stored_refresh"), incoming
    )
    with_month_key = combined.selectExpr("*", f"{_MONTH_KEY} AS month_key")
    with_last_refresh = with_month_key.selectExpr(
        "*", f"max(stored_refresh) {_PRODUCT_MONTH_WINDOW} AS last_refresh"
    )
    return _settled(
        with_last_refresh.filter(
            "stored_refresh IS NOT NULL OR last_refresh IS NULL OR refresh > last_refresh"
        )
    )


def _settled(daily_partials: DataFrame) -> DataFrame:
    """Merge partial aggregates per product and day, counting only deals at the product's monthly minimum price."""
    with_monthly_min = daily_partials.selectExpr(
        "*", f"min(min_sale_price) {_PRODUCT_MONTH_WINDOW} AS month_floor"
    )
    merge_exprs = _partial_merge_exprs(
        "sum(IF(min_sale_price = month_floor, deals_count, 0))"
    )
    return (
        with_monthly_min.groupBy("product_key", "month_key", "date_day")
        .agg(*aliased_columns(**merge_exprs))
        .drop("month_key")
    )


def _partial_merge_exprs(deals_count_expr: str) -> dict[str, str]:
    return {
        **{
            name: f"min({name})" if name.startswith("min_") else f"sum({name})"
            for name in PARTIAL_AGGREGATES
        },
        "unit_price_sum": "CAST(sum(unit_price_sum) AS DECIMAL(22, 2))",
        "deals_count": deals_count_expr,
        "refresh": "max(refresh)",
    }
