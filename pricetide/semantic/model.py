"""Definitions of the measures and dimensions available to queries.

Each measure is computed from mergeable partial aggregates. This allows pre-aggregating facts before the product
join, rolling fine time grains up to coarser ones, and querying a stored rollup instead of the facts.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column

from pricetide.functions import aliased_columns
from pricetide.warehouse.products import ATTRIBUTES

PARTIAL_AGGREGATES = {
    "snapshots": "count(*)",
    "deals_count": "count_if(is_lowest_in_month)",
    "priced": "count(sale_price)",
    "sale_price_sum": "sum(sale_price)",
    "min_sale_price": "min(sale_price)",
    "unit_priced": "count(unit_price)",
    "unit_price_sum": "sum(unit_price)",
    "min_unit_price": "min(unit_price)",
}


@dataclass(frozen=True)
class Measure:
    """A final aggregate expression (``total``) over partial aggregates (``parts``).

    If ``per_product`` is set, the partial aggregates must also be grouped by ``product_key``.
    """

    total: str
    parts: tuple[str, ...]
    per_product: bool = False


MEASURES = {
    "snapshots": Measure("coalesce(sum(snapshots), 0)", ("snapshots",)),
    "deals_count": Measure("coalesce(sum(deals_count), 0)", ("deals_count",)),
    "min_sale_price": Measure("min(min_sale_price)", ("min_sale_price",)),
    "average_sale_price": Measure(
        "try_divide(sum(sale_price_sum), sum(priced))", ("sale_price_sum", "priced")
    ),
    "average_unit_price": Measure(
        "try_divide(DOUBLE(sum(unit_price_sum)), sum(unit_priced))",
        ("unit_price_sum", "unit_priced"),
    ),
    "min_unit_price": Measure("min(min_unit_price)", ("min_unit_price",)),
    "products": Measure(
        "count(DISTINCT product_key)", ("snapshots",), per_product=True
    ),
    "products_at_floor": Measure(
        "count(DISTINCT product_key) FILTER (WHERE deals_count > 0)",
        ("deals_count",),
        per_product=True,
    ),
}
MEASURES["count"] = MEASURES["snapshots"]
STANDARD_MEASURES = (
    "snapshots",
    "deals_count",
    "min_sale_price",
    "average_sale_price",
    "average_unit_price",
)

FACT_DIMENSIONS = (
    "sale_price",
    "unit_price",
    "pack_quantity",
    "is_lowest_in_month",
    "scraped_at",
)
PRODUCT_DIMENSIONS = ATTRIBUTES
DATE_DIMENSIONS = ("date_day", "year", "month", "day_name", "is_weekend")
TIME_DIMENSIONS = ("hour_24", "time_slot", "is_flash_sale_frame")
DIMENSIONS = (*FACT_DIMENSIONS, *PRODUCT_DIMENSIONS, *DATE_DIMENSIONS, *TIME_DIMENSIONS)
TIME_GRAIN_DIMENSIONS = ("scraped_at", "date_day")


def partial_aggregate_names(measures: Sequence[str]) -> list[str]:
    return [
        name
        for name in PARTIAL_AGGREGATES
        if any(name in MEASURES[measure].parts for measure in measures)
    ]


def build_partial_aggregates(measures: Sequence[str]) -> list[Column]:
    """Build the partial aggregates over facts that ``build_final_aggregates`` needs for these measures."""
    return aliased_columns(
        **{name: PARTIAL_AGGREGATES[name] for name in partial_aggregate_names(measures)}
    )


def build_final_aggregates(measures: Sequence[str]) -> list[Column]:
    """Build the expressions that combine partial aggregates into these measures."""
    return aliased_columns(**{measure: MEASURES[measure].total for measure in measures})


def validate_names(kind: str, names: Iterable[str], valid_names: Iterable[str]) -> None:
    """Raise a ``ValueError`` listing the valid names if any name is unknown."""
    valid_names = list(valid_names)
    for name in names:
        if name not in valid_names:
            raise ValueError(
                f"unknown {kind} {name!r}; choose from {', '.join(valid_names)}"
            )
