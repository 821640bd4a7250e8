"""Equi-joins for skewed data, where one key (such as a promoted listing) may account for a large share of the rows."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, ceil, col, expr

from pricetide.functions import aliased_columns
from pricetide.sources.scratch import materialize

# Session config for the row count above which a key is considered skewed and split across tasks.
SKEW_THRESHOLD_ROWS_CONF = "spark.pricetide.heavyKeyRows"
DEFAULT_SKEW_THRESHOLD_ROWS = 20_000
# For very large tables the threshold rises to this fraction of all rows, so there are always fewer than 2**20 skewed keys.
MIN_SKEWED_KEY_FRACTION = 2**-20
# 16 million bits: at most 262,144 rows of two longs are broadcast, regardless of table size.
BITMAP_FILTER_BITS = 2**24

# Producing this many joined pairs costs about as much as shuffling and sorting one row.
_PAIRS_PER_ROW = 16


def skew_aware_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "left",
    nulls_match: bool = False,
    counts: str | None = None,
) -> DataFrame:
    """Join ``left`` to ``right`` on ``keys``, salting skewed keys to spread them across tasks.

    If ``right`` is within the session's broadcast threshold, Spark broadcasts it and ``left`` is not shuffled; pass
    aggregates through ``materialize_unless_small`` first. Otherwise the left rows of each skewed key are salted by a
    hash of ``spread_by``, using as many salts as needed, and the matching right rows are replicated to every salt.
    Other keys are not replicated.

    Detecting skewed keys requires a scan of ``left``. If ``right`` was aggregated from ``left``, pass its row count
    column as ``counts`` to skip that scan. ``right`` must then contain every skewed key, even those not needed in the
    result, because missing keys are not salted.

    ``how`` is 'left', 'inner', 'left_semi' or 'left_anti'. The join keys must have the same types on both sides.
    """
    if is_broadcastable(right):
        return join_on(left, right, keys, how, nulls_match)

    skewed_keys = broadcast(
        find_skewed_keys(right, keys, counts)
        if counts
        else find_skewed_keys(left, keys)
    )

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        with_salts = df.join(skewed_keys, expr(f"{key_hash(keys)} = _key_hash"), "left")
        return with_salts.selectExpr(
            "* EXCEPT (_key_hash, _salts)", f"{salt_expr} AS _salt"
        )

    salted_left = add_salt(
        left, f"IF(_salts IS NULL, 0, pmod(hash({spread_by}), _salts))"
    )
    replicated_right = add_salt(right, "explode(sequence(0, coalesce(_salts, 1) - 1))")
    return join_on(
        salted_left, replicated_right, [*keys, "_salt"], how, nulls_match
    ).drop("_salt")


def with_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    having: str = "true",
    **aggregates: str,
) -> DataFrame:
    """Add ``group_size`` and ``aggregates`` to each row, keeping only the groups that satisfy ``having``.

    Equivalent to an unbounded window, but without moving a whole group to one task. ``rows`` is scanned twice.
    """
    groups = rows.groupBy(*keys).agg(
        *aliased_columns(group_size="count(*)", **aggregates)
    )
    matching_or_skewed = materialize_unless_small(
        groups.filter(
            f"({having}) OR group_size > {get_skew_threshold(rows.sparkSession)}"
        )
    )
    return skew_aware_join(
        rows,
        matching_or_skewed,
        keys,
        spread_by,
        "inner",
        nulls_match=True,
        counts="group_size",
    ).filter(having)


def salted_many_to_many_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_spread_by: str,
    right_spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Run an 'inner' or 'left' join with skew on both sides, salting each key according to its output size.

    Rows of a skewed key are bucketed by a hash of ``left_spread_by`` or ``right_spread_by``. The buckets form a grid in
    which each cell joins one left bucket to one right bucket. Rows of other keys are not replicated.
    """
    if is_broadcastable(right):
        return join_on(left, right, keys, how)
    right = right.dropna(subset=list(keys))

    def count_by_key(df: DataFrame, count_col: str) -> DataFrame:
        return df.groupBy(*aliased_columns(_key_hash=key_hash(keys))).agg(
            *aliased_columns(**{count_col: "DOUBLE(count(*))"})
        )

    key_counts = (
        count_by_key(left, "lefts")
        .join(count_by_key(right, "rights"), "_key_hash", "left")
        .fillna(1, "rights")
    )
    salt_counts = _with_salt_counts(
        key_counts.selectExpr("*", f"lefts + lefts * rights / {_PAIRS_PER_ROW} AS size")
    )
    grid_width = "INT(least(ceil(sqrt(_salts * rights / lefts)), _salts, rights))"
    grids = salt_counts.selectExpr(
        "_key_hash",
        f"{grid_width} AS _columns",
        "INT(ceil(_salts / _columns)) AS _rows",
    )
    grids = broadcast(materialize(grids))

    def add_grid_salts(
        df: DataFrame, spread_by: str, hashed_axis: str, replicated_axis: str
    ) -> DataFrame:
        with_grid = df.join(
            grids, expr(f"{key_hash(keys)} = _key_hash"), "left"
        ).fillna(1, ["_rows", "_columns"])
        salt_expr = f"pmod(hash({spread_by}), {hashed_axis}s)"
        replicate_expr = f"explode(sequence(0, {replicated_axis}s - 1))"
        return with_grid.selectExpr(
            "*",
            f"{salt_expr} AS {hashed_axis}",
            f"{replicate_expr} AS {replicated_axis}",
        )

    salted_right = add_grid_salts(right, right_spread_by, "_column", "_row").selectExpr(
        *right.columns, "_row", "_column", "true AS _met"
    )
    joined = join_on(
        add_grid_salts(left, left_spread_by, "_row", "_column"),
        salted_right,
        [*keys, "_row", "_column"],
        how,
    )
    # A key with several right buckets always has matches, so drop unmatched rows caused by an empty bucket.
    return joined.filter("_met OR _columns = 1").drop(
        "_key_hash", "_rows", "_columns", "_row", "_column", "_met"
    )


def prefilter_by_bitmap(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose ``key`` is in ``lookup_df``, plus some false positives, without shuffling ``df``.

    Keys are hashed into a fixed-size bitmap, so the false positive rate rises as the bitmap fills.
    """
    bit = f"pmod(xxhash64({key}), {BITMAP_FILTER_BITS})"
    bitmap = lookup_df.groupBy(*aliased_columns(_word=f"{bit} DIV 64")).agg(
        *aliased_columns(_bits=f"bit_or(shiftleft(1L, INT({bit} % 64)))")
    )
    is_set = f"_word = {bit} DIV 64 AND bit_get(_bits, INT({bit} % 64)) = 1"
    return df.join(broadcast(bitmap), expr(is_set), "left_semi")


def materialize_unless_small(df: DataFrame) -> DataFrame:
    """Materialize ``df`` unless it is already broadcastable. Spark overestimates an aggregate's size until it is computed."""
    return df if is_broadcastable(df) else materialize(df)


def is_broadcastable(df: DataFrame) -> bool:
    """Whether Spark puts the table's size within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    nulls_match: bool = False,
) -> DataFrame:
    """Join on ``keys``, optionally with null-safe equality, keeping the key columns of ``left``."""
    right_aliases = {key: f"_their_{key}" for key in keys}
    equality_op = "<=>" if nulls_match else "="
    condition = " AND ".join(
        f"{left_key} {equality_op} {right_key}"
        for left_key, right_key in right_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(right_aliases), expr(condition), how
    ).drop(*right_aliases.values())


def union_tables(*tables: DataFrame) -> DataFrame:
    """Union tables by name, allowing missing columns. Grouping the result by key replaces outer joins with one shuffle."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def find_skewed_keys(
    df: DataFrame, keys: Sequence[str], weight: str = "1"
) -> DataFrame:
    """Return ``_key_hash`` and the salt count ``_salts`` for keys whose total ``weight`` exceeds the per-task limit.

    Each such key exceeds ``MIN_SKEWED_KEY_FRACTION`` of the total, which bounds the result regardless of input size.
    """
    key_sizes = df.groupBy(*aliased_columns(_key_hash=key_hash(keys))).agg(
        *aliased_columns(size=f"sum({weight})")
    )
    return _with_salt_counts(key_sizes).select("_key_hash", "_salts")


def get_skew_threshold(spark: SparkSession) -> int:
    return int(
        spark.conf.get(SKEW_THRESHOLD_ROWS_CONF, str(DEFAULT_SKEW_THRESHOLD_ROWS))
    )


def key_hash(keys: Sequence[str]) -> str:
    """Return the SQL key hash used for skew handling. Collisions only affect how work is split, never the results."""
    return f"xxhash64({', '.join(keys)})"


def _with_salt_counts(key_sizes: DataFrame) -> DataFrame:
    """Keep the keys whose ``size`` exceeds the per-task limit and add ``_salts``, the number of tasks each needs."""
    threshold = get_skew_threshold(key_sizes.sparkSession)
    per_task_limit = key_sizes.selectExpr(
        f"greatest(sum(size) * {MIN_SKEWED_KEY_FRACTION}D, {threshold}D)"
    ).scalar()
    num_salts = ceil(col("size") / per_task_limit).cast("int")
    return (
        key_sizes.filter(f"size > {threshold}")
        .withColumn("_salts", num_salts)
        .filter("_salts > 1")
    )
