"""Exact quantiles from value counts, requiring one row per distinct value in a group rather than one per occurrence."""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def with_quantiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight_col: str,
    **percentiles: int,
) -> DataFrame:
    """Add a column per named percentile: the smallest value with at least that percentage of its group at or below it.

    Each row of ``histogram`` represents ``weight_col`` occurrences, and a value may appear in several rows. Null values
    are ignored. The 50th percentile is the median, taking the lower middle value if the count is even.
    """
    window = f"PARTITION BY {', '.join(keys)} ORDER BY {value_col}"
    full_window = f"{window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    weight_sum = f"sum(CASE WHEN {value_col} IS NOT NULL THEN {weight_col} END)"
    cumulative = histogram.selectExpr(
        "*",
        f"{weight_sum} OVER ({window}) AS _up_to",
        f"{weight_sum} OVER ({full_window}) AS _all",
    )
    quantiles = (
        f"min(CASE WHEN _up_to * 100 >= _all * {percentile:d} THEN {value_col} END) OVER ({full_window}) AS {name}"
        for name, percentile in percentiles.items()
    )
    return cumulative.selectExpr("* EXCEPT (_up_to, _all)", *quantiles)
