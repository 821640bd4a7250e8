"""Approximate aggregations using fixed-size sketches, built per task and merged by Spark."""

from pyspark.sql import DataFrame

from pricetide.functions import clock, aliased_columns, once
from pricetide.functions.listings import link_host
from pricetide.functions.prices import unit_price

DAILY_SKETCH_SCHEMA = "day DATE, host STRING, snapshots BIGINT, sketch BINARY"

# 2^14 registers give distinct counts a standard error of 0.8%.
_LOG_REGISTERS = 14
# The quantile rank error is at most 1/2000 of the group's row count.
_QUANTILE_ACCURACY = 2000
_MERGE_TASKS = 256


def build_daily_product_sketches(staged_df: DataFrame) -> DataFrame:
    """Build HLL sketches with ``DAILY_SKETCH_SCHEMA``. Ids are hashed first because the sketch skips empty strings."""
    valid_df = staged_df.filter("product_id IS NOT NULL AND scraped_at IS NOT NULL")
    by_day_and_host = valid_df.groupBy(
        *aliased_columns(day=clock.day_of("scraped_at"), host=link_host("product_link"))
    )
    return by_day_and_host.agg(
        *aliased_columns(
            snapshots="count(*)",
            sketch=f"hll_sketch_agg(xxhash64(product_id), {_LOG_REGISTERS})",
        )
    )


def products_seen(sketches_df: DataFrame) -> DataFrame:
    """Estimate the distinct product count per host for each day and each month."""
    periods_expr = f"stack(2, 'day', day, 'month', {clock.month_of('day')}) AS (grain, period_start)"
    by_period_and_host = sketches_df.selectExpr("*", periods_expr).groupBy(
        "grain", "period_start", "host"
    )
    return by_period_and_host.agg(
        *aliased_columns(
            snapshots="sum(snapshots)",
            products_estimate="hll_sketch_estimate(hll_union_agg(sketch))",
        )
    )


def compute_unit_price_percentiles(staged_df: DataFrame) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of positive unit prices per brand and month."""
    month_expr = clock.month_of("scraped_at")
    price_expr = once(unit_price("sale_price", "pack_quantity"))
    prices_df = staged_df.filter("scraped_at IS NOT NULL").selectExpr(
        "brand", f"{month_expr} AS month", f"{price_expr} AS price"
    )
    percentiles_expr = (
        f"percentile_approx(DOUBLE(price), array(0.1, 0.5, 0.9), {_QUANTILE_ACCURACY})"
    )
    percentiles_df = (
        prices_df.filter("price > 0")
        .groupBy("brand", "month")
        .agg(*aliased_columns(snapshots="count(*)", bands=percentiles_expr))
    )
    columns = (
        f"CAST(bands[{index}] AS DECIMAL(12, 2)) AS {name}"
        for index, name in enumerate(("p10", "p50", "p90"))
    )
    return percentiles_df.selectExpr("brand", "month", "snapshots", *columns)


def find_frequent_products(raw_df: DataFrame, min_support: float = 0.002) -> DataFrame:
    """Return every product with at least ``min_support`` of the rows, and none with less than half of that.

    A frequent-items sketch has an error of at most 3.5 * row count / sketch size, here under a fifth of the threshold.
    Sketches are merged in two stages so that no single task has to read a sketch from every partition.
    """
    sketch_size = round(20 / min_support)
    top_k = round(2 / min_support)
    valid_df = raw_df.filter("product_id IS NOT NULL")
    by_bucket = valid_df.selectExpr(
        "product_id", f"spark_partition_id() % {_MERGE_TASKS} AS merger"
    ).groupBy("merger")
    sketches_df = by_bucket.agg(
        *aliased_columns(
            sketch=f"approx_top_k_accumulate(product_id, {sketch_size})",
            rows="count(*)",
        )
    )
    # Without a grouping key, empty partitions would emit an empty sketch, which Spark cannot merge.
    merged_df = sketches_df.groupBy(*aliased_columns(everything="true")).agg(
        *aliased_columns(
            sketch=f"approx_top_k_combine(sketch, {sketch_size})",
            total_rows="sum(rows)",
        )
    )
    top_products_df = merged_df.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {top_k})) AS (product_id, rows_estimate)",
        "total_rows",
    )
    return top_products_df.filter(
        f"rows_estimate >= total_rows * {0.75 * min_support!r}D"
    )
