"""Running aggregates over ordered groups that may be too large for one task.

A window partitioned by product sorts all rows of a product in one task, so it is used only for non-skewed keys. Rows
of skewed keys are range-partitioned by key and order into consecutive, evenly sized chunks, regardless of their
distribution over time. Windows run within each chunk and are combined with the aggregate of the preceding chunks.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from pricetide.functions import is_one_of, aliased_columns
from pricetide.functions.clock import day_of
from pricetide.operators.joins import find_skewed_keys, join_on, key_hash
from pricetide.sources.scratch import materialize

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


@dataclass(frozen=True)
class RunningAggregate:
    """An ``aggregate`` of ``value`` over the preceding rows.

    ``combine`` is a SQL template that merges the result within the current chunk (``{near}``) with the result from
    preceding chunks (``{far}``). Either is null if there are no such rows.
    """

    value: str
    aggregate: str
    combine: str
    last_row_only: bool = False

    def over(self, window: str) -> str:
        if self.last_row_only:
            return f"lag({self.value}) OVER ({window})"
        return f"{self.aggregate}({self.value}) OVER ({window} {_PRECEDING_ROWS_FRAME})"


def total(value: str) -> RunningAggregate:
    """Return a running sum over the preceding rows, which is 0 if there are none."""
    return RunningAggregate(value, "sum", "coalesce({near}, 0) + coalesce({far}, 0)")


def running_max(value: str) -> RunningAggregate:
    return RunningAggregate(value, "max", "greatest({near}, {far})")


def running_min(value: str) -> RunningAggregate:
    return RunningAggregate(value, "min", "least({near}, {far})")


def previous_row(*columns: str) -> RunningAggregate:
    """Lag ``columns`` by one row as a struct, null for the first row. ``columns`` must start with the ordering columns."""
    return RunningAggregate(
        f"struct({', '.join(columns)})",
        "max",
        "coalesce({near}, {far})",
        last_row_only=True,
    )


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add each of ``aggregates``, computed over the strictly preceding rows with the same keys, ordered by ``order_by``.

    An aggregate may reference those listed before it. ``order_by`` must be unique within each group; without keys, all
    rows form one group. ``rows`` is scanned more than once, so it should be cheap to read or materialized.
    """
    if not keys:
        return _aggregate_in_chunks(
            _range_partition(rows, order_by), keys, order_by, aggregates
        )
    skewed_hashes = [row["_key_hash"] for row in find_skewed_keys(rows, keys).collect()]
    if not skewed_hashes:
        return _aggregate_in_single_window(rows, keys, order_by, aggregates)
    is_skewed = is_one_of(key_hash(keys), skewed_hashes)
    non_skewed = _aggregate_in_single_window(
        rows.filter(f"NOT {is_skewed}"), keys, order_by, aggregates
    )
    skewed = _aggregate_in_chunks(
        _range_partition(rows.filter(is_skewed), [*keys, *order_by]),
        keys,
        order_by,
        aggregates,
    )
    return non_skewed.unionByName(skewed)


def with_running_aggregates_by_tick(
    ticks: DataFrame, time_col: str, **aggregates: RunningAggregate
) -> DataFrame:
    """Add running aggregates to a table with one row per clock tick, chunking by day to avoid materialization."""
    return with_running_aggregates_by_chunk(
        ticks, time_col, day_of(time_col), **aggregates
    )


def with_running_aggregates_by_chunk(
    rows: DataFrame, order_by: str, chunk_expr: str, **aggregates: RunningAggregate
) -> DataFrame:
    """Add global running aggregates. ``chunk_expr`` must be non-decreasing in ``order_by`` and bound chunk count and size."""
    return _aggregate_in_chunks(
        rows.selectExpr("*", f"{chunk_expr} AS _chunk"), [], [order_by], aggregates
    )


def _aggregate_in_single_window(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: dict[str, RunningAggregate],
) -> DataFrame:
    for name, spec in aggregates.items():
        expr = spec.combine.format(
            near=spec.over(_window_spec(keys, order_by)), far="NULL"
        )
        rows = rows.selectExpr("*", f"{expr} AS {name}")
    return rows


def _range_partition(rows: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition into chunks. Boundaries are sampled, so the result is materialized to keep chunks stable across reads."""
    return materialize(
        rows.repartitionByRange(*order_by).selectExpr(
            "*", "spark_partition_id() AS _chunk"
        )
    )


def _aggregate_in_chunks(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: dict[str, RunningAggregate],
) -> DataFrame:
    """Compute running aggregates within each chunk and merge in the results from preceding chunks.

    Only one group can span each chunk boundary, so at most one row per chunk is broadcast.
    """
    chunk_keys = [*keys, "_chunk"]
    cross_chunk_window = _window_spec(keys, ["_chunk"])
    for name, spec in aggregates.items():
        chunk_results = rows.groupBy(chunk_keys).agg(
            *aliased_columns(_result=f"{spec.aggregate}({spec.value})")
        )
        carryover = chunk_results.selectExpr(
            *chunk_keys,
            f"{spec.aggregate}(_result) OVER ({cross_chunk_window} {_PRECEDING_ROWS_FRAME}) AS _far",
            f"row_number() OVER ({cross_chunk_window}) > 1 AS _continues",
        )
        within_chunk = rows.selectExpr(
            "*", f"{spec.over(_window_spec(chunk_keys, order_by))} AS _near"
        )
        joined = join_on(
            within_chunk,
            broadcast(carryover.filter("_continues")),
            chunk_keys,
            "left",
            nulls_match=True,
        )
        combined_expr = spec.combine.format(near="_near", far="_far")
        rows = joined.selectExpr(
            "* EXCEPT (_near, _far, _continues)", f"{combined_expr} AS {name}"
        )
    return rows.drop("_chunk")


def _window_spec(keys: Sequence[str], order_by: Sequence[str]) -> str:
    partition_clause = f"PARTITION BY {', '.join(keys)} " if keys else ""
    return f"{partition_clause}ORDER BY {', '.join(order_by)}"
