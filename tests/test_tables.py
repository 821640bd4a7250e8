from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pricetide.sources.partitions import (
    PARTITION_PERIOD_CONF,
    Partitioning,
    partition_by_batch,
    partition_by_time,
)
from pricetide.sources.scratch import (
    RETENTION_SECONDS_CONF,
    materialize,
    scratch_path,
    step_scratch,
)
from pricetide.sources.tables import WriteConflictError, EpochTable, KeyedTable, Table
from pricetide.sources.versions import list_unreferenced_folders
from tests.faults import killed_before_publishing
from tests.frames import evaluate_expression, make_df, rows_of

KEY_VALUE_SCHEMA = "key INT, value STRING"
BY_TENS = Partitioning("part", "key DIV 10")


def test_unwritten_table_is_empty(spark, tmp_path):
    df = Table(spark, str(tmp_path / "missing"), KEY_VALUE_SCHEMA).read()
    assert (df.dtypes, df.count()) == ([("key", "int"), ("value", "string")], 0)


def test_retried_epoch_overwrites_its_own_rows(spark, tmp_path):
    table = EpochTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    for epoch, row in [(0, (1, "a")), (1, (2, "first try")), (1, (2, "second try"))]:
        table.write_epoch(make_df(spark, KEY_VALUE_SCHEMA, [row]), epoch)
    assert rows_of(table.read()) == [(1, "a"), (2, "second try")]
    assert rows_of(table.read_before(1)) == [(1, "a")]


def test_upsert_does_not_rewrite_existing_files(spark, tmp_path):
    table = KeyedTable(
        spark,
        str(tmp_path),
        KEY_VALUE_SCHEMA,
        ["key"],
        Partitioning("part", "coalesce(key DIV 10, 0)"),
    )
    table.upsert(
        make_df(
            spark,
            KEY_VALUE_SCHEMA,
            [(1, "old"), (2, "old"), (None, "old"), (11, "old")],
        )
    )
    original_files = set(table.read().inputFiles())
    table.upsert(
        make_df(spark, KEY_VALUE_SCHEMA, [(2, "new"), (None, "new"), (21, "new")])
    )
    expected = sorted(
        [(1, "old"), (2, "new"), (None, "new"), (11, "old"), (21, "new")], key=repr
    )
    assert rows_of(table.read()) == expected
    assert original_files < set(table.read().inputFiles())
    table.compact()
    assert (rows_of(table.read()), len(table.read().inputFiles())) == (expected, 3)


def test_upsert_failure_before_commit_preserves_existing_rows(
    spark, tmp_path, monkeypatch
):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], BY_TENS)
    table.upsert(make_df(spark, KEY_VALUE_SCHEMA, [(1, "old"), (2, "old")]))
    updates_df = make_df(spark, KEY_VALUE_SCHEMA, [(2, "new")])
    with killed_before_publishing(monkeypatch):
        table.upsert(updates_df)
    assert rows_of(table.read()) == [(1, "old"), (2, "old")]
    table.upsert(updates_df)
    assert rows_of(table.read()) == [(1, "old"), (2, "new")]
    assert len(list_unreferenced_folders(spark, table.path)) == 1


def test_failed_replace_preserves_existing_rows(spark, tmp_path):
    table = Table(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    table.replace(make_df(spark, KEY_VALUE_SCHEMA, [(1, "old")]))
    with pytest.raises(PySparkException):
        table.replace(
            table.read().selectExpr("key", "STRING(raise_error(value)) AS value")
        )
    assert (rows_of(table.read()), list_unreferenced_folders(spark, table.path)) == (
        [(1, "old")],
        [],
    )


def test_compaction_preserves_concurrent_appends_and_is_idempotent(spark, tmp_path):
    table = Table(spark, str(tmp_path), KEY_VALUE_SCHEMA, [BY_TENS])
    for key in (1, 2, 11):
        table.append(make_df(spark, KEY_VALUE_SCHEMA, [(key, "a")]))
    compaction = table.prepare_compaction()
    table.append(make_df(spark, KEY_VALUE_SCHEMA, [(21, "a")]))
    expected = rows_of(table.read())
    compaction.commit()
    assert (
        {file_group.partition for file_group in compaction.before},
        len(compaction.after),
    ) == ({(0,)}, 1)
    assert rows_of(table.read()) == expected and len(expected) == 4
    assert not table.compact().before


def test_large_partition_is_compacted_into_multiple_files(spark, tmp_path):
    table = Table(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, [Partitioning("part", "INT(key > 0)")]
    )
    for _ in range(8):
        table.append(spark.range(1000).selectExpr("INT(id) AS key", "uuid() AS value"))
    expected = rows_of(table.read())
    target_size = 2 * max(file_group.size for file_group in table.version().pieces)
    assert sorted(
        file_group.files for file_group in table.compact(target_size).after
    ) in ([1, 3], [1, 4])
    assert rows_of(table.read()) == expected
    assert not table.compact(target_size).before


def test_overlapping_compaction_raises_write_conflict(spark, tmp_path):
    table = Table(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    for key in (1, 2):
        table.append(make_df(spark, KEY_VALUE_SCHEMA, [(key, "a")]))
    first = table.prepare_compaction()
    second = table.prepare_compaction()
    first.commit()
    with pytest.raises(WriteConflictError):
        second.commit()
    assert rows_of(table.read(), "key") == [(1,), (2,)]


def test_retention_deletes_replaced_files_of_current_application_only(
    spark, tmp_path, monkeypatch
):
    session = spark.newSession()
    session.conf.set(RETENTION_SECONDS_CONF, "0")
    table = Table(session, str(tmp_path), KEY_VALUE_SCHEMA)
    with monkeypatch.context() as other_app_patch:
        other_app_patch.setattr("pricetide.sources.scratch._removable", set())
        table.replace(make_df(session, KEY_VALUE_SCHEMA, [(1, "theirs")]))
    other_app_dir = f"{table.data}/{table.version().pieces[0].folder}"
    for value in ("first", "second"):
        table.replace(make_df(session, KEY_VALUE_SCHEMA, [(1, value)]))
    assert list_unreferenced_folders(session, table.path) == [other_app_dir]


def test_table_path_allows_spaces_but_rejects_glob_patterns(spark, tmp_path):
    df = make_df(spark, KEY_VALUE_SCHEMA, [(1, "a")])
    table = Table(spark, f"{tmp_path}/giá cũ", KEY_VALUE_SCHEMA, [BY_TENS])
    table.append(df)
    assert rows_of(table.read()) == [(1, "a")]
    with pytest.raises(ValueError, match="pattern"):
        Table(spark, f"{tmp_path}/prices[1]", KEY_VALUE_SCHEMA).append(df)


def test_plain_parquet_directory_is_readable_but_rejects_appends(spark, tmp_path):
    df = make_df(spark, KEY_VALUE_SCHEMA, [(1, "a")])
    table = Table(spark, str(tmp_path / "plain"), KEY_VALUE_SCHEMA)
    df.write.parquet(table.path)
    with pytest.raises(ValueError):
        table.append(df)
    assert rows_of(table.read()) == [(1, "a")]


def test_upsert_rejects_mismatched_partitioning(spark, tmp_path):
    df = make_df(spark, KEY_VALUE_SCHEMA, [(1, "a")])
    KeyedTable(
        spark,
        str(tmp_path),
        KEY_VALUE_SCHEMA,
        ["key"],
        Partitioning("tens", "key DIV 10"),
    ).upsert(df)
    with pytest.raises(ValueError, match="not written with partitions ones"):
        KeyedTable(
            spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], Partitioning("ones", "key")
        ).upsert(df)


@pytest.mark.parametrize(
    ("period", "key"), [("month", 202603), ("day", 20260308), ("hour", 2026030802)]
)
def test_partition_granularity_follows_session_config(spark, period, key):
    session = spark.newSession()
    session.conf.set(PARTITION_PERIOD_CONF, period)
    batch_ids = ["price_20260308T023000_1", "real_1772937000_1", None]
    timestamps = [datetime(2026, 3, 8, 2, 30), None]
    scheduled_key, manual_key, *fallback_keys = evaluate_expression(
        spark,
        partition_by_batch(session).value,
        "batch_id STRING",
        [*batch_ids, *"abcdef"],
    )
    assert (
        scheduled_key == manual_key == key
        and max(fallback_keys) < 0
        and len(set(fallback_keys)) > 2
    )
    assert evaluate_expression(
        spark, partition_by_time(session, "t").value, "t TIMESTAMP_NTZ", timestamps
    ) == [key, 0]


def test_step_scratch_uses_checkpoint_dir_and_cleans_up_only_its_own_files(spark):
    outer_df = materialize(spark.range(3))
    with pytest.raises(ZeroDivisionError), step_scratch(spark):
        step_file = Path(
            materialize(spark.range(3)).inputFiles()[0].removeprefix("file://")
        )
        assert step_file.exists() and step_file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
        raise ZeroDivisionError
    assert not step_file.exists()
    assert outer_df.count() == 3


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(sparkContext=spark_context, conf={}), "rows")
