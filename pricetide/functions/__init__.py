"""Builders for scalar Spark SQL expressions.

Each function takes and returns SQL strings, so the same logic works in both DataFrames and catalog views, and a
plan is built in a few calls to Spark instead of one per operator.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr


def aliased_columns(**expressions: str) -> list[Column]:
    """Convert SQL expressions to aliased columns for ``select``, ``groupBy`` and ``agg``."""
    return [
        expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def is_one_of(value: str, numbers: Iterable[int]) -> str:
    """Build an ``IN`` predicate, or ``false`` if the list is empty."""
    in_list = ", ".join(f"{number:d}" for number in numbers)
    return f"({value} IN ({in_list}))" if in_list else "false"


def once(value: str) -> str:
    """Evaluate an expensive expression once per row. A plain projection would be inlined into every downstream filter."""
    return f"explode(array({value}))"


def eval_each_once(*columns: str) -> str:
    """Evaluate several expressions once per row, like ``once``. Each must be a column or have an alias."""
    return f"inline(array(struct({', '.join(columns)})))"


def quoted(text: str) -> str:
    """Quote text as a SQL string literal. Dollar signs are also escaped to prevent ``${name}`` variable substitution."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )
