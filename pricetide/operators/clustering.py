"""K-means over the full dataset, with results independent of partitioning.

Several initializations run together, so each iteration is one aggregation and only the centres are collected. For
determinism, sampling uses a hash of each point and sums use decimals, which are independent of row order.
"""

import json
from collections.abc import Sequence
from math import hypot

from pyspark.sql import DataFrame

from pricetide.functions import aliased_columns, quoted

NUM_INITS = 8
MAX_ITERATIONS = 50
# Convergence tolerance: stop when no run reduces its sum of squared distances by more than this fraction.
MIN_IMPROVEMENT = 0.01

Centres = list[list[float]]


def with_clusters(
    points: DataFrame, feature_cols: Sequence[str], num_clusters: int, output_col: str
) -> DataFrame:
    """Add the cluster id as ``output_col``. Clusters are numbered from 0 by their centre's distance from the origin.

    ``points`` is scanned once per iteration, so it should be cheap to read. Coordinates must be below one million.
    """
    centres_by_run = _init_kmeans_plus_plus(points, feature_cols, num_clusters)
    costs = [float("inf")] * NUM_INITS
    for _ in range(MAX_ITERATIONS if centres_by_run[0] else 0):
        previous_costs = costs
        centres_by_run, costs = _step(points, feature_cols, centres_by_run)
        if all(
            cost >= previous_cost * (1 - MIN_IMPROVEMENT)
            for cost, previous_cost in zip(costs, previous_costs)
        ):
            break
    best_centres = sorted(
        centres_by_run[costs.index(min(costs))], key=lambda centre: hypot(*centre)
    )
    return _with_nearest_centre(points, feature_cols, [best_centres]).selectExpr(
        *points.columns, f"_nearest AS {output_col}"
    )


def _init_kmeans_plus_plus(
    points: DataFrame, feature_cols: Sequence[str], num_clusters: int
) -> list[Centres]:
    """Sample initial centres with k-means++, weighting points by squared distance to the nearest chosen centre."""
    point_expr = f"array({', '.join(feature_cols)})"
    centres_by_run: list[Centres] = [[] for _ in range(NUM_INITS)]
    for centre_id in range(num_clusters):
        # Weighted sampling: give each point an exponential variate with its squared distance as the rate, then take the minimum.
        sample_key = f"-ln((pmod(xxhash64({point_expr}, _start, {centre_id}), {2**52}) + 1) / {2**52}) / coalesce(_distance, 1)"
        candidates = _with_nearest_centre(points, feature_cols, centres_by_run).filter(
            "_distance IS NULL OR _distance > 0"
        )
        for run, sampled in (
            candidates.groupBy("_start")
            .agg(*aliased_columns(first=f"min(struct({sample_key}, {point_expr}))"))
            .collect()
        ):
            centres_by_run[run].append(sampled[1])
    return centres_by_run


def _step(
    points: DataFrame, feature_cols: Sequence[str], centres_by_run: list[Centres]
) -> tuple[list[Centres], list[float]]:
    """Run one Lloyd iteration, returning each run's updated centres and its sum of squared distances before the update."""

    def decimal_sum(expr: str) -> str:
        return f"DOUBLE(sum(CAST({expr} AS DECIMAL(28, 14))))"

    mean_expr = f"array({', '.join(f'{decimal_sum(column)} / count(*)' for column in feature_cols)})"
    by_cluster = _with_nearest_centre(points, feature_cols, centres_by_run).groupBy(
        "_start", "_nearest"
    )
    updated_centres = [[] for _ in centres_by_run]
    costs = [0.0 for _ in centres_by_run]
    for run, _, centre, cost in sorted(
        by_cluster.agg(
            *aliased_columns(centre=mean_expr, cost=decimal_sum("_distance"))
        ).collect()
    ):
        updated_centres[run].append(centre)
        costs[run] += cost
    return updated_centres, costs


def _with_nearest_centre(
    points: DataFrame, feature_cols: Sequence[str], centres_by_run: list[Centres]
) -> DataFrame:
    """Return one row per point and run (``_start``), with the ``_nearest`` centre and the squared ``_distance`` to it."""
    centres_expr = f"from_json({quoted(json.dumps(centres_by_run))}, 'ARRAY<ARRAY<ARRAY<DOUBLE>>>')"
    distances = ", ".join(
        " + ".join(
            f"pow({column} - get(_centres, {centre_id})[{dim}], 2)"
            for dim, column in enumerate(feature_cols)
        )
        for centre_id in range(max(1, *map(len, centres_by_run)))
    )
    points_by_run = points.selectExpr(
        "*", f"posexplode({centres_expr}) AS (_start, _centres)"
    )
    return points_by_run.selectExpr(
        "*", f"array({distances}) AS _distances"
    ).selectExpr(
        "* EXCEPT (_centres, _distances)",
        "array_min(_distances) AS _distance",
        "INT(array_position(_distances, array_min(_distances)) - 1) AS _nearest",
    )
