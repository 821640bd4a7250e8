"""Test the generic operators against brute force on skewed data, where one key holds at least a third of the rows."""

import random
from itertools import combinations

import numpy as np
import pytest

from pricetide.operators.clustering import with_clusters
from pricetide.operators.components import find_component_roots
from pricetide.operators.fixed_effects import estimate_period_effects
from pricetide.operators.joins import (
    find_skewed_keys,
    join_on,
    skew_aware_join,
    materialize_unless_small,
)
from pricetide.operators.ordered import (
    running_min,
    previous_row,
    total,
    with_running_aggregates,
)
from pricetide.operators.quantiles import with_quantiles
from pricetide.operators.similarity import find_similar_sets
from tests.frames import make_df, rows_of


@pytest.fixture
def events():
    rng = random.Random(1)
    keys = ["hot"] * 20 + [None] * 3 + [f"k{i}" for i in range(30)]
    return [(i, rng.choice(keys), rng.choice([None, *range(50)])) for i in range(400)]


@pytest.fixture
def rows(spark, events):
    return make_df(spark, "id INT, key STRING, value INT", events)


@pytest.mark.parametrize(
    ("how", "nulls_match"),
    [("left", False), ("inner", True), ("left_semi", True), ("left_anti", False)],
)
def test_skew_aware_join_matches_plain_join(spark, as_at_scale, rows, how, nulls_match):
    lookup_df = make_df(
        spark,
        "key STRING, label STRING",
        [("hot", "a"), ("hot", "b"), (None, "c"), ("k1", "d"), ("unused", "e")],
    )
    expected = rows_of(join_on(rows, lookup_df, ["key"], how, nulls_match))
    assert (
        rows_of(skew_aware_join(rows, lookup_df, ["key"], "id", how, nulls_match))
        == expected
    )


def test_skew_aware_join_distributes_hot_key_across_all_partitions(
    spark, as_at_scale, rows
):
    joined_df = skew_aware_join(
        rows, make_df(spark, "key STRING, label STRING", [("hot", "a")]), ["key"], "id"
    )
    partition_ids = {
        row.task
        for row in joined_df.selectExpr("key", "spark_partition_id() AS task").collect()
        if row.key == "hot"
    }
    assert len(partition_ids) == int(spark.conf.get("spark.sql.shuffle.partitions"))


@pytest.mark.parametrize(("groups", "is_shuffled"), [(10, False), (3_000_000, True)])
def test_join_strategy_depends_on_actual_aggregate_size(
    spark, capsys, groups, is_shuffled
):
    large_df = spark.range(3_000_000).selectExpr(
        "id", f"xxhash64(id % {groups}) AS key"
    )
    skew_aware_join(
        large_df,
        materialize_unless_small(large_df.groupBy("key").count()),
        ["key"],
        "id",
    ).explain()
    assert ("SortMergeJoin" in capsys.readouterr().out) == is_shuffled


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("is_chunked", [True, False])
def test_running_aggregates_match_brute_force(request, rows, events, keys, is_chunked):
    if is_chunked:
        request.getfixturevalue("as_at_scale")
    expected = []
    for event_id, key, _ in events:
        preceding_events = [
            event for event in events[:event_id] if not keys or event[1] == key
        ]
        values = [value for *_, value in preceding_events if value is not None]
        expected.append(
            (
                event_id,
                sum(values),
                min(values, default=None),
                preceding_events[-1][0] if preceding_events else None,
            )
        )
    result_df = with_running_aggregates(
        rows,
        keys,
        ["id"],
        sum=total("value"),
        low=running_min("value"),
        before=previous_row("id"),
    )
    assert rows_of(result_df, "id", "sum", "low", "before.id") == sorted(
        expected, key=repr
    )


def test_quantiles_are_not_interpolated(spark):
    counts_df = make_df(
        spark,
        "key INT, value INT, n INT",
        [(1, 10, 1), (1, 20, 1), (1, None, 9), (2, 5, 19), (2, 7, 1), (3, None, 1)],
    )
    quantiles_df = with_quantiles(
        counts_df, ["key"], "value", "n", median=50, p95=95, p96=96
    )
    assert set(rows_of(quantiles_df, "key", "median", "p95", "p96")) == {
        (1, 10, 20, 20),
        (2, 5, 5, 7),
        (3, None, None, None),
    }


def test_connected_components_handle_long_chains_and_hubs(spark, as_at_scale):
    chain = random.Random(2).sample(range(100, 160), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((spoke, 90) for spoke in range(10, 50)),
        (1, 2),
        (2, 1),
        (5, 5),
    ]
    expected = {
        (2, 1),
        (90, 10),
        *((spoke, 10) for spoke in range(11, 50)),
        *((node, 100) for node in range(101, 160)),
    }
    assert rows_of(
        find_component_roots(make_df(spark, "a INT, b INT", edges), "a", "b")
    ) == sorted(expected, key=repr)


@pytest.mark.parametrize("threshold", [0.6, 0.8])
def test_similarity_join_finds_every_pair(spark, threshold):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(70)]
    sets = []
    for size in [1, 2, 3, 4, 5, 9, 14, 20, 36, 40, 41, 44, 50]:
        base_words = rng.sample(vocabulary, size)
        for _ in range(10):
            words = {
                *base_words[rng.randint(0, size // 5) :],
                *rng.sample(vocabulary, rng.randint(0, 1 + size // 8)),
            }
            sets.append((len(sets), rng.choice("ab"), words))
    expected = {
        (left[0], right[0], similarity)
        for left, right in combinations(sets, 2)
        if left[1] != right[1]
        and (similarity := len(left[2] & right[2]) / len(left[2] | right[2]))
        >= threshold
    }
    sets_df = make_df(
        spark,
        "set_id INT, origin STRING, words ARRAY<STRING>",
        [(*head, sorted(words)) for *head, words in sets],
    )
    actual = [
        (*sorted(pair), similarity)
        for *pair, similarity in find_similar_sets(sets_df, threshold).collect()
    ]
    assert len(expected) > 50
    assert sorted(actual) == sorted(expected)


def test_period_effects_are_none_when_disconnected_from_first_period(spark):
    values = [
        ("a", 0, 1.0),
        ("a", 1, 3.0),
        ("b", 1, 10.0),
        ("b", 2, 9.5),
        ("c", 3, 1.0),
        ("c", 4, 2.0),
        ("d", 2, 7.0),
    ]
    effects = estimate_period_effects(
        make_df(spark, "item STRING, period INT, value DOUBLE", values), periods=5
    )
    assert effects == [0, pytest.approx(2), pytest.approx(1.5), None, None]


def test_clustering_recovers_well_separated_groups(spark):
    centroids = np.array([[0.02, 0.02], [0.3, 0.02], [0.02, 0.6]])
    noise = np.random.default_rng(4).uniform(-0.02, 0.02, (300, 2))
    points = [(i % 3, *(centroids[i % 3] + offset)) for i, offset in enumerate(noise)]
    clustered_df = with_clusters(
        make_df(spark, "group INT, x DOUBLE, y DOUBLE", points),
        ["x", "y"],
        3,
        "cluster",
    )
    assert set(rows_of(clustered_df, "`group`", "cluster")) == {(0, 0), (1, 1), (2, 2)}


def test_clustering_separates_close_groups_regardless_of_partitioning(spark):
    points_df = spark.range(120).selectExpr(
        "id", "0.195D + id % 2 * 0.01 + id * 1e-7 AS x", "0D AS y"
    )
    baseline_rows, repartitioned_rows = (
        rows_of(with_clusters(df, ["x", "y"], 2, "cluster"))
        for df in (points_df, points_df.repartition(7))
    )
    assert baseline_rows == repartitioned_rows
    assert all(cluster == point_id % 2 for point_id, _, _, cluster in baseline_rows)
    assert with_clusters(points_df.limit(0), ["x", "y"], 2, "cluster").isEmpty()
    assert (
        rows_of(with_clusters(points_df, ["y"], 2, "cluster"), "cluster")
        == [(0,)] * 120
    )


def test_all_skewed_keys_are_salted(spark, as_at_scale):
    df = spark.range(5000 * 24).selectExpr("id % 5000 AS key")
    assert rows_of(find_skewed_keys(df, ["key"]), "_salts") == [(2,)] * 5000
