"""Table partitioning schemes. Lookups and compaction work per partition, so larger deployments need finer ones."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from pricetide.functions.clock import hour_key, timestamp_literal

# Session config keys. A table keeps the values it was first written with.
HASH_BUCKETS_CONF = "spark.pricetide.hashBuckets"
PARTITION_PERIOD_CONF = "spark.pricetide.partitionPeriod"

_PERIOD_DIVISORS = {"month": 10_000, "day": 100, "hour": 1}
_FALLBACK_PARTITION_COUNT = 8


@dataclass(frozen=True)
class Partitioning:
    """A partition column ``name`` and its expression ``value``, which yields a non-null integer, stable per key."""

    name: str
    value: str

    def touched_by(self, rows: DataFrame) -> Callable[[int], bool]:
        """Return a predicate that matches the partitions ``rows`` fall into."""
        affected_partitions = set(
            rows.selectExpr(f"collect_set({self.value})").first()[0]
        )
        return lambda partition: partition in affected_partitions


def partition_by_hash(spark: SparkSession, column: str) -> Partitioning:
    """Partition into hash buckets, for keys that are not time-ordered."""
    num_buckets = int(spark.conf.get(HASH_BUCKETS_CONF, "8"))
    return Partitioning(
        f"bucket_of_{num_buckets}", f"pmod(xxhash64({column}), {num_buckets})"
    )


def partition_by_time(spark: SparkSession, timestamp_expr: str) -> Partitioning:
    """Partition by a timestamp in the key, so that new keys fall into the current period."""
    return _partition_by_period(spark, hour_key(timestamp_expr), otherwise="0")


def partition_by_batch(spark: SparkSession) -> Partitioning:
    """Partition by the tick or start time (epoch seconds) in the batch ID, so new batches fall into the current period.

    IDs in any other format are hashed into fallback partitions with negative values.
    """
    tick = "regexp_extract(batch_id, '^price_(20[0-9]{2}[01][0-9][0-3][0-9]T[0-2][0-9])', 1)"
    epoch_seconds = (
        "BIGINT(nullif(regexp_extract(batch_id, '^real_([0-9]{1,10})(_|$)', 1), ''))"
    )
    start_time = f"({timestamp_literal('1970-01-01')} + make_dt_interval(0, 0, 0, {epoch_seconds}))"
    hour = f"coalesce(BIGINT(nullif(replace({tick}, 'T'), '')), {hour_key(start_time)})"
    return _partition_by_period(
        spark,
        hour,
        otherwise=f"-1 - pmod(xxhash64(batch_id), {_FALLBACK_PARTITION_COUNT})",
    )


def _partition_by_period(
    spark: SparkSession, hour_expr: str, otherwise: str
) -> Partitioning:
    """Partition by the configured period. ``hour_expr`` yields a ``yyyymmddhh`` number, or null for ``otherwise``."""
    period = spark.conf.get(PARTITION_PERIOD_CONF, "month")
    if period not in _PERIOD_DIVISORS:
        raise ValueError(
            f"{PARTITION_PERIOD_CONF} must be one of {', '.join(_PERIOD_DIVISORS)}, not {period!r}"
        )
    return Partitioning(
        f"in_{period}",
        f"coalesce(({hour_expr}) DIV {_PERIOD_DIVISORS[period]}, {otherwise})",
    )
