"""Test that streaming results are unaffected by micro-batch boundaries or a crash between writing and checkpointing."""

import logging
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from pricetide import schemas
from pricetide.sources.archive import Archive
from pricetide.sources.topics import FolderTopic, open_topic
from pricetide.specification import get_specification_sql
from pricetide.streaming import queries
from pricetide.streaming.consumer import CatchUpConsumer, Consumer
from pricetide.streaming.job import STATE_DEFAULTS, StreamJob
from tests.comparison import assert_same_table, run_sql
from tests.frames import make_df, rows_of
from tests.odd_rows import as_json


@pytest.fixture(scope="module")
def resent_data(spark, odd_data, tmp_path_factory) -> str:
    """Return a directory of the edge-case tables, with all messages resent at once to a new topic as three files."""
    data_dir = tmp_path_factory.mktemp("resent")
    for table_path in Path(odd_data).glob("*.parquet"):
        if table_path.stem != "price_messages":
            (data_dir / table_path.name).symlink_to(table_path)
    topic = FolderTopic(spark, str(data_dir / "topic"))
    topic.send(
        Archive(spark, odd_data)
        .messages.repartitionByRange(3, "msg_offset")
        .sortWithinPartitions("msg_offset")
    )
    assert len(topic.read().inputFiles()) == 3
    topic.read().write.parquet(str(data_dir / "price_messages.parquet"))
    return str(data_dir)


@pytest.fixture
def rough_runs(spark, resent_data, monkeypatch):
    """Patch every job to read three micro-batches, crash after writing the second, and then restart twice."""
    topic = FolderTopic(spark, f"{resent_data}/topic", files_per_trigger=1)
    original_run = StreamJob.run

    def run_with_restarts(job: StreamJob, _original_topic) -> None:
        original_write = job.write

        def write_then_fail(batch_df, epoch):
            original_write(batch_df, epoch)
            if epoch == 1:
                raise InterruptedError("stopped")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped"
        ):
            patch.setattr(job, "write", write_then_fail)
            original_run(job, topic)
        original_run(job, topic)
        original_run(job, topic)

    monkeypatch.setattr(StreamJob, "run", run_with_restarts)


@pytest.mark.parametrize(
    "query",
    [
        queries.consume_price_stream,
        queries.backlog_catch_up,
        queries.hot_deal_alert_texts,
        queries.stream_new_floor_alerts,
        queries.stream_alerts_against_history,
        queries.stream_batch_status,
        queries.stream_latest_price,
        queries.stream_quarter_hour_prices,
        queries.stream_drop_redeliveries,
        queries.stream_release_closed_batches,
        queries.stream_monthly_deals,
    ],
)
def test_results_are_unaffected_by_micro_batching_and_restarts(
    spark, resent_data, rough_runs, query
):
    assert_same_table(
        query(spark, resent_data), run_sql(resent_data, get_specification_sql(query))
    )


def test_incremental_read_rejects_files_out_of_offset_order(spark, tmp_path):
    for name, offset in (("first", 2), ("second", 1)):
        make_df(spark, schemas.MESSAGES, [(offset, None, "{}")]).write.parquet(
            str(tmp_path / name)
        )
    with pytest.raises(ValueError, match="do not follow the offsets"):
        FolderTopic(spark, str(tmp_path), files_per_trigger=1).stream()


def test_consumer_assigns_dense_ids_and_logs_alert_count(
    spark, resent_data, tmp_path, caplog
):
    topic = FolderTopic(spark, f"{resent_data}/topic")
    consumer = Consumer(spark, str(tmp_path))
    with caplog.at_level(logging.INFO, "pricetide"):
        consumer.run(topic)
    ids = [event_id for (event_id,) in rows_of(consumer.raw.read(), "id")]
    assert len(set(ids)) == len(ids) <= max(ids) <= topic.read().count()
    assert f"'alerts': {consumer.alerts.read().count()}," in caplog.text


def test_catch_up_assigns_new_ids_and_preserves_payloads(spark, odd_data, tmp_path):
    archive = Archive(spark, odd_data)
    consumer = CatchUpConsumer(spark, str(tmp_path))
    consumer.adopt(archive.raw_events, archive.batch_control)
    consumer.run(archive.topic)
    raw_df = consumer.raw.read()
    assert (
        raw_df.select("id").distinct().count()
        == raw_df.count()
        > archive.raw_events.count()
    )
    assert (
        raw_df.join(archive.messages, "msg_offset")
        .filter("raw_data != payload OR consumed_at IS NULL")
        .isEmpty()
    )
    assert not consumer.quarantine.read().isEmpty()
    with pytest.raises(RuntimeError, match="already run"):
        consumer.adopt(archive.raw_events, archive.batch_control)


def test_consumer_ingests_messages_sent_while_running(spark, tmp_path):
    topic = open_topic(spark, str(tmp_path / "topic"))
    consumer = Consumer(spark, str(tmp_path / "consumer"))
    price_payload = as_json(
        type="DATA",
        batch_id="b",
        product_id="p",
        product_name="n",
        sale_price=5,
        scraped_at=None,
    )
    query = consumer.start(topic, every="100 milliseconds")
    try:
        for payload, expected_statuses in [
            (price_payload, []),
            (as_json(type="EOF", batch_id="b"), [("DONE",)]),
        ]:
            topic.send(
                make_df(spark, "batch_id STRING, payload STRING", [("b", payload)])
            )
            query.processAllAvailable()
            assert rows_of(consumer.raw.read(), "raw_data") == [(price_payload,)]
            assert rows_of(consumer.control.read(), "status") == expected_statuses
    finally:
        query.stop()
    assert all(spark.conf.get(key, None) is None for key in STATE_DEFAULTS)
