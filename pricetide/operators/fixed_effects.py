"""Direct (non-iterative) least squares solver for a two-way fixed effects model with item and period effects.

Item effects are absorbed by demeaning within each item on the executors, which leaves one normal equation per period.
Only those equations are collected, so driver cost depends on the number of periods, not the number of items or rows.
"""

import numpy as np
from pyspark.ml.feature import CountVectorizerModel, Normalizer
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame

from pricetide.functions import aliased_columns
from pricetide.sources.scratch import materialize


def estimate_period_effects(panel_df: DataFrame, periods: int) -> list[float | None]:
    """Estimate each period's effect relative to period 0, or None if no chain of shared items connects the two.

    ``panel_df`` must have ``item``, ``period`` and ``value`` columns and be unique on item and period. Every period
    from 0 to ``periods - 1`` must be present.
    """
    if not periods:
        return []
    items_df = materialize(
        panel_df.groupBy("item").agg(
            *aliased_columns(seen="array_agg(struct(period, value))", mean="avg(value)")
        )
    )
    by_period = items_df.selectExpr("inline(seen)", "mean").groupBy("period")
    period_totals_df = by_period.agg(
        *aliased_columns(items="count(*)", deviation="sum(value - mean)")
    )
    _, item_counts, demeaned_sums = np.array(sorted(period_totals_df.collect())).T

    overlap = _period_overlap_matrix(
        items_df.selectExpr("CAST(seen.period AS ARRAY<STRING>) AS seen_in"), periods
    )
    estimable_periods = _periods_connected_to_base(overlap > 0)[1:]
    normal_matrix = np.diag(item_counts) - overlap
    estimates = np.linalg.solve(
        normal_matrix[np.ix_(estimable_periods, estimable_periods)],
        demeaned_sums[estimable_periods],
    )
    effects = {0: 0.0, **dict(zip(estimable_periods.tolist(), estimates.tolist()))}
    return [effects.get(period) for period in range(periods)]


def _period_overlap_matrix(items_df: DataFrame, periods: int) -> np.ndarray:
    """Count the items shared by each pair of periods, weighting each item by the inverse of its period count.

    The vectors are sparse, so the cost per item is quadratic in its observed periods, not the total number of periods.
    """
    vocabulary = [str(period) for period in range(periods)]
    indicators_df = CountVectorizerModel.from_vocabulary(
        vocabulary, inputCol="seen_in", outputCol="present"
    ).transform(items_df)
    normalized_df = Normalizer(inputCol="present", outputCol="presence").transform(
        indicators_df
    )
    vectors_df = MLUtils.convertVectorColumnsFromML(normalized_df.select("presence"))
    return RowMatrix(vectors_df, numCols=periods).computeGramianMatrix().toArray()


def _periods_connected_to_base(adjacency: np.ndarray) -> np.ndarray:
    visited = frontier = np.arange(len(adjacency)) == 0
    while frontier.any():
        frontier = adjacency[frontier].any(axis=0) & ~visited
        visited = visited | frontier
    return np.flatnonzero(visited)
