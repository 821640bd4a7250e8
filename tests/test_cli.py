import re

import pytest

from pricetide.cli import main
from pricetide.sources.archive import Archive
from pricetide.streaming.consumer import Consumer
from tests.frames import rows_of


@pytest.fixture
def run(spark, tmp_path, small_data):
    """Return a function that runs a CLI command after substituting {tmp}, {data} and {warehouse}."""
    warehouse_args = f"--warehouse {tmp_path}/warehouse --namespace {tmp_path.name} --staging-namespace {tmp_path.name}"
    return lambda command: main(
        command.format(tmp=tmp_path, data=small_data, warehouse=warehouse_args).split()
    )


def test_pipeline_runs_end_to_end(spark, run, tmp_path, capsys):
    assert run("publish --data {data} --topic {tmp}/topic --out {tmp}/report") == 0
    assert run("stream consumer --topic {tmp}/topic --folder {tmp}/landed") == 0
    assert run("build --data {tmp}/landed {warehouse}") == 0
    assert (
        run(
            "ask {warehouse} --measures count --filter sale_price > 0 --out {tmp}/answer"
        )
        == 0
    )
    expected_count = (
        Archive(spark, f"{tmp_path}/landed").raw_events.filter("sale_price > 0").count()
    )
    assert (
        rows_of(spark.read.parquet(f"{tmp_path}/answer"))
        == [(expected_count,)]
        != [(0,)]
    )

    assert run("test --data {tmp}/landed {warehouse} --now 2020-01-01") == 1
    assert "time_in_past" in capsys.readouterr().out


def test_flow_runs_incrementally_by_batch(spark, run, tmp_path, small_data):
    batch_ids = [
        batch_id
        for (batch_id,) in rows_of(
            Archive(spark, small_data).search_responses.select("batch_id").distinct()
        )[:2]
    ]
    for batch_id in batch_ids:
        assert (
            run(
                "flow --data {data} --topic {tmp}/topic --folder {tmp}/landed {warehouse} --batch-id "
                + batch_id
            )
            == 0
        )
    raw_events = Archive(spark, f"{tmp_path}/landed").raw_events
    assert [
        batch_id for (batch_id,) in rows_of(raw_events.select("batch_id").distinct())
    ] == batch_ids
    assert spark.table(f"{tmp_path.name}.rpt_daily_deals").count() == raw_events.count()


def test_build_fails_when_batch_wait_times_out(run):
    assert run("build --data {data} {warehouse} --wait-for unknown --timeout 0") == 1


def test_named_query_accepts_parameters(spark, run, tmp_path):
    assert (
        run(
            'query brand_comparison --data {data} --set brands ["Kelumo"] --out {tmp}/answer'
        )
        == 0
    )
    assert rows_of(spark.read.parquet(f"{tmp_path}/answer"), "brand") == [("Kelumo",)]


def test_ask_fails_when_warehouse_is_not_built(run, caplog):
    assert run("ask {warehouse} --measures count") == 2
    assert "has not been built" in caplog.text


def test_catch_up_on_replayed_history_is_idempotent(spark, run, tmp_path, small_data):
    assert run("replay --data {data} --topic {tmp}/topic") == 0
    for _ in range(2):
        assert (
            run(
                "stream catch-up --topic {tmp}/topic --folder {tmp}/landed --history {data}"
            )
            == 0
        )
    landed = Archive(spark, f"{tmp_path}/landed")
    history = Archive(spark, small_data)
    assert rows_of(landed.raw_events, "id") == rows_of(history.raw_events, "id")
    assert Consumer(spark, f"{tmp_path}/landed").alerts.read().isEmpty()


def test_full_refresh_preserves_extended_date_dimension(spark, run, tmp_path):
    assert (
        run("build --data {data} {warehouse} --select dim_date --last-day 2030-12-31")
        == 0
    )
    assert run("build --data {data} {warehouse} --select dim_date --full-refresh") == 0
    assert rows_of(
        spark.table(f"{tmp_path.name}.dim_date"), "min(year)", "max(year)"
    ) == [(2024, 2030)]


def test_corrections_update_catalog_and_superseded_directories_are_listed(
    spark, run, tmp_path, capsys
):
    assert run("build --data {data} {warehouse} --full-refresh") == 0
    before = rows_of(spark.table(f"{tmp_path.name}.fact_price_snapshots"))
    assert run("correct --data {data} {warehouse}") == 0
    after = rows_of(spark.table(f"{tmp_path.name}.fact_price_snapshots"))
    assert after != before

    assert run("leftovers {tmp}/warehouse") == 0
    stale_dirs = capsys.readouterr().out.split()
    active_files = spark.table(f"{tmp_path.name}.fact_price_snapshots").inputFiles()
    assert stale_dirs and not any(
        f"{folder}/" in file for folder in stale_dirs for file in active_files
    )


def test_compacts_consumer_raw_table(spark, run, tmp_path, small_data):
    raw_table = Archive(spark, f"{tmp_path}/landed").raw_table
    history = Archive(spark, small_data).raw_before("2026-02-04")
    for parity in (0, 1):
        raw_table.append(history.filter(f"id % 2 = {parity}"))
    assert run("compact --data {tmp}/landed") == 0
    assert len(raw_table.read().inputFiles()) == len(
        set(rows_of(history, "DATE(consumed_at)"))
    )
    assert rows_of(raw_table.read()) == rows_of(history)
    assert run("compact --data {data}") == 2


def test_history_alerts_require_history_option(run):
    assert run("stream history-alerts --topic {tmp}/topic --folder {tmp}/alerts") == 2
    assert (
        run(
            "stream history-alerts --topic {tmp}/topic --folder {tmp}/alerts --history {data}"
        )
        == 0
    )
