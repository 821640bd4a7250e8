"""Query the star schema using named measures and dimensions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, desc_nulls_last

from pricetide.functions import clock, aliased_columns
from pricetide.operators.joins import skew_aware_join, materialize_unless_small
from pricetide.semantic import model
from pricetide.semantic.filters import Filter, apply_filters, prune_partitions
from pricetide.semantic.model import (
    MEASURES,
    STANDARD_MEASURES,
    build_partial_aggregates,
    validate_names,
    build_final_aggregates,
)
from pricetide.warehouse.reports import wide_facts
from pricetide.warehouse.star import Star, with_dates, with_minutes

_DIMENSION_KEYS = {
    "dates": "date_key",
    "minutes": "time_key",
    "products": "product_key",
}


def metric_query(
    star: Star,
    measures: Sequence[str] = (),
    dimensions: Sequence[str] = (),
    filters: Sequence[Filter] = (),
    time_grain: str | None = None,
    order_by: Sequence[str] = (),
    limit: int | None = None,
) -> DataFrame:
    """Compute ``measures`` for each combination of ``dimensions`` present in the facts.

    Only referenced dimension tables are joined. Measure filters apply after aggregation. ``time_grain`` truncates
    the ``scraped_at`` and ``date_day`` dimensions to the start of their period. Prefix a name in ``order_by`` with '-'
    to sort descending; nulls sort last, and the dimensions break ties.
    """
    _validate(measures, dimensions, time_grain, order_by)
    required_measures = [
        *measures,
        *(condition.member for condition in filters if condition.member in MEASURES),
    ] or ["snapshots"]
    referenced_members = {*dimensions, *(condition.member for condition in filters)}
    needs_product_join = not referenced_members.isdisjoint(model.PRODUCT_DIMENSIONS)

    facts = _select_fact_source(
        prune_partitions(star, filters), required_measures, referenced_members
    )
    if not referenced_members.isdisjoint(model.DATE_DIMENSIONS):
        facts = with_dates(facts, star)
    if not referenced_members.isdisjoint(model.TIME_DIMENSIONS):
        facts = with_minutes(facts, star)
    facts = apply_filters(
        facts, filters, set(model.DIMENSIONS) - set(model.PRODUCT_DIMENSIONS)
    )

    group_keys = {
        name: _truncate_to_grain(name, time_grain)
        for name in dimensions
        if name not in model.PRODUCT_DIMENSIONS
    }
    if needs_product_join or any(
        MEASURES[measure].per_product for measure in required_measures
    ):
        group_keys["product_key"] = "product_key"
    partials = facts.groupBy(*aliased_columns(**group_keys)).agg(
        *build_partial_aggregates(required_measures)
    )
    if needs_product_join:
        partials = apply_filters(
            _with_products(partials, star, dimensions, time_grain),
            filters,
            model.PRODUCT_DIMENSIONS,
        )

    aggregated = partials.groupBy(*dimensions).agg(
        *build_final_aggregates(required_measures)
    )
    result = apply_filters(aggregated, filters, MEASURES).selectExpr(
        *dimensions, *measures
    )
    if order_by or (limit is not None and dimensions):
        result = result.orderBy(parse_sort_order([*order_by, *dimensions]))
    return result if limit is None else result.limit(limit)


def metrics_for_all_dimension_rows(
    star: Star, dimension: str, measures: Sequence[str] = STANDARD_MEASURES
) -> DataFrame:
    """Compute measures for every row of the 'dates', 'minutes' or 'products' table, including rows without facts."""
    validate_names("dimension table", [dimension], _DIMENSION_KEYS)
    validate_names("measure", measures, MEASURES)
    table = getattr(star, dimension)
    join_key = _DIMENSION_KEYS[dimension]
    partials = _preaggregate_facts(star, measures, **{join_key: join_key})
    return (
        table.join(partials, join_key, "left")
        .groupBy(table.columns)
        .agg(*build_final_aggregates(measures))
    )


def metrics_at_every_grain(
    star: Star, measures: Sequence[str] = STANDARD_MEASURES
) -> DataFrame:
    """Compute measures per ``grain`` and ``period_start``, scanning facts once and rolling up hourly aggregates."""
    validate_names("measure", measures, MEASURES)
    hourly_partials = _preaggregate_facts(
        star, measures, hour_start=clock.period_start("scraped_at", "hour")
    )
    period_exprs = ", ".join(
        f"'{grain}', {clock.period_start('hour_start', grain)}"
        for grain in clock.GRAINS
    )
    stacked = hourly_partials.selectExpr(
        "*", f"stack({len(clock.GRAINS)}, {period_exprs}) AS (grain, period_start)"
    )
    return stacked.groupBy("grain", "period_start").agg(
        *build_final_aggregates(measures)
    )


def unified_view(star: Star) -> DataFrame:
    """Return a denormalized view of the facts with all queryable dimensions."""
    return wide_facts(star).selectExpr("event_id", *model.DIMENSIONS)


def parse_sort_order(names: Sequence[str]) -> list[Column]:
    """Convert names to sort expressions: ascending by default, descending with a '-' prefix. Nulls sort last."""
    return [
        desc_nulls_last(name[1:]) if name.startswith("-") else asc_nulls_last(name)
        for name in names
    ]


def _validate(
    measures: Sequence[str],
    dimensions: Sequence[str],
    grain: str | None,
    order_by: Sequence[str],
) -> None:
    validate_names("measure", measures, MEASURES)
    validate_names("dimension", dimensions, model.DIMENSIONS)
    selected_members = [*dimensions, *measures]
    if not selected_members or len(set(selected_members)) < len(selected_members):
        raise ValueError(
            "a question needs at least one measure or dimension, and none twice"
        )
    validate_names(
        "sort key", (name.removeprefix("-") for name in order_by), selected_members
    )
    if grain and set(dimensions).isdisjoint(model.TIME_GRAIN_DIMENSIONS):
        raise ValueError(
            f"a time grain needs one of the dimensions {', '.join(model.TIME_GRAIN_DIMENSIONS)}"
        )


def _select_fact_source(
    star: Star, measures: Sequence[str], members: set[str]
) -> DataFrame:
    needs_deal_flag = (
        "is_lowest_in_month" in members
        or "deals_count" in model.partial_aggregate_names(measures)
    )
    return star.facts if needs_deal_flag else star.snapshots


def _preaggregate_facts(
    star: Star, measures: Sequence[str], **group_keys: str
) -> DataFrame:
    if any(MEASURES[measure].per_product for measure in measures):
        group_keys["product_key"] = "product_key"
    return (
        _select_fact_source(star, measures, set())
        .groupBy(*aliased_columns(**group_keys))
        .agg(*build_partial_aggregates(measures))
    )


def _truncate_to_grain(dimension: str, grain: str | None) -> str:
    return (
        clock.period_start(dimension, grain)
        if grain and dimension in model.TIME_GRAIN_DIMENSIONS
        else dimension
    )


def _with_products(
    partials: DataFrame, star: Star, dimensions: Sequence[str], grain: str | None
) -> DataFrame:
    """Join product attributes to the partial aggregates, handling skew where needed.

    The calendar bounds the row count per product, unless rows are grouped by price, pack size or exact timestamp.
    """
    products = star.products.selectExpr("product_key", *model.PRODUCT_DIMENSIONS)
    high_cardinality_dimensions = {"sale_price", "unit_price", "pack_quantity"} | (
        set() if grain else {"scraped_at"}
    )
    if spread_by := ", ".join(
        name for name in dimensions if name in high_cardinality_dimensions
    ):
        return skew_aware_join(
            partials, materialize_unless_small(products), ["product_key"], spread_by
        )
    return partials.join(products, "product_key", "left")
