"""Query filters on dimensions and measures. Values are passed to Spark as literals, never as raw SQL."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, timedelta
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, year

from pricetide.functions.clock import timestamp_literal
from pricetide.semantic.model import (
    DIMENSIONS,
    TIME_GRAIN_DIMENSIONS,
    MEASURES,
    validate_names,
)
from pricetide.warehouse.star import Star


def _within_days(member: Column, days: tuple[date | str, date | str]) -> Column:
    start_date, end_date = (date.fromisoformat(str(day)) for day in days)
    return (member >= _literal(start_date)) & (
        member < _literal(end_date + timedelta(days=1))
    )


def _literal(value: Any) -> Column:
    return expr(timestamp_literal(value)) if isinstance(value, date) else lit(value)


OPERATORS = {
    "=": lambda member, value: member.eqNullSafe(_literal(value)),
    "!=": lambda member, value: ~member.eqNullSafe(_literal(value)),
    "<": lambda member, value: member < _literal(value),
    "<=": lambda member, value: member <= _literal(value),
    ">": lambda member, value: member > _literal(value),
    ">=": lambda member, value: member >= _literal(value),
    "in": lambda member, values: member.isin([_literal(value) for value in values]),
    "contains": lambda member, text: member.contains(text),
    "within_days": _within_days,
}

_MONTH_KEY_OPERATORS = {
    **dict.fromkeys(("=", "in"), lambda month, *months: month.isin(list(months))),
    **dict.fromkeys(("<", "<="), lambda month, end: month <= end),
    **dict.fromkeys((">", ">="), lambda month, start: month >= start),
    "within_days": lambda month, start, end: month.between(start, end),
}
_MONTH_KEY_PART_EXPRS = {"year": "month_key DIV 100", "month": "month_key % 100"}


@dataclass(frozen=True)
class Filter:
    """A predicate on a dimension or measure, e.g. ``Filter("brand", "in", ["A", "B"])``.

    '=' and '!=' are null-safe. 'within_days' takes a start and an end date, and includes both days in full.
    """

    member: str
    operator: str
    value: Any

    def __post_init__(self):
        validate_names("member", [self.member], [*DIMENSIONS, *MEASURES])
        validate_names("operator", [self.operator], OPERATORS)


def apply_filters(
    df: DataFrame, filters: Iterable[Filter], members: Iterable[str]
) -> DataFrame:
    """Apply only the filters that reference one of ``members``."""
    for condition in filters:
        if condition.member in members:
            df = df.filter(
                OPERATORS[condition.operator](col(condition.member), condition.value)
            )
    return df


def prune_partitions(star: Star, filters: Iterable[Filter]) -> Star:
    """Prune the month partitions that cannot match the filters, so they are never scanned."""
    for condition in filters:
        if (predicate := _month_partition_predicate(condition)) is not None:
            star = star.in_months(predicate)
    return star


def _month_partition_predicate(condition: Filter) -> Column | None:
    """Widen a filter to a whole-month predicate on ``month_key``, or return ``None`` if none can be derived."""
    member = condition.member
    operator = _MONTH_KEY_OPERATORS.get(condition.operator)
    values = (
        list(condition.value)
        if condition.operator in ("in", "within_days")
        else [condition.value]
    )
    if operator is None or None in values:
        return None
    if member in TIME_GRAIN_DIMENSIONS:
        timestamps = [_literal(value).cast("timestamp_ntz") for value in values]
        return operator(
            col("month_key"), *(year(ts) * 100 + F.month(ts) for ts in timestamps)
        )
    if member in _MONTH_KEY_PART_EXPRS and condition.operator != "within_days":
        return operator(expr(_MONTH_KEY_PART_EXPRS[member]), *map(_literal, values))
    return None
