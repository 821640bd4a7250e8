"""Tests for the chat, Kafka and database connectors, limited to what can run offline."""

import json
import uuid
from collections.abc import Callable
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException, StreamingQueryException

from pricetide import schemas
from pricetide.sources.archive import Archive
from pricetide.sources.chat import ChatService
from pricetide.sources.scratch import scratch_path
from pricetide.sources.topics import (
    MAX_KAFKA_PARTITIONS,
    from_kafka_records,
    open_topic,
    to_kafka_records,
)
from pricetide.specification import get_specification_sql
from pricetide.streaming.alerts import AlertDelivery
from pricetide.streaming.queries import alert_delivery, hot_deal_alert_texts
from tests.comparison import run_sql
from tests.frames import make_df, rows_of

# The URL, chat ID and token are dummy test values.
CHAT_CONFIG = {
    "url": "https://chat.example/bot{token}/send",
    "chat_id": "42",
    "token": "made-up-token",
}


@pytest.fixture
def alerts(small_data) -> dict[int, str]:
    rows = run_sql(small_data, get_specification_sql(hot_deal_alert_texts)).to_pylist()
    return {row["msg_offset"]: row["message"] for row in rows}


def test_alerts_are_skipped_without_token(spark, small_data, alerts):
    actual = rows_of(alert_delivery(spark, small_data))
    assert actual == sorted(
        ((offset, text, "skipped", None) for offset, text in alerts.items()), key=repr
    )


def make_fake_service(log_dir: Path, get_status: Callable[[str, int], int]) -> Callable:
    """Return a fake HTTP connection class that logs each request to a file.

    The response status depends on the message text and its attempt count on that connection.
    """

    class Connection:
        def __init__(self, host: str, timeout: float):
            self.host = host
            self.name = uuid.uuid4().hex
            self.texts = []

        def request(self, method: str, target: str, body: bytes, headers: dict) -> None:
            self.texts.append(json.loads(body)["text"])
            entry = json.dumps([f"https://{self.host}{target}", json.loads(body)])
            (log_dir / f"{self.name}-{len(self.texts)}").write_text(entry)

        def getresponse(self) -> SimpleNamespace:
            status = get_status(self.texts[-1], self.texts.count(self.texts[-1]))
            return SimpleNamespace(
                status=status, read=bytes, getheader=lambda name, default: default
            )

        def close(self) -> None:
            pass

    return Connection


def test_rate_limited_requests_are_retried_on_same_connection(spark, tmp_path):
    service = make_fake_service(
        tmp_path, lambda text, attempt: 429 if attempt < 3 or text == "never" else 200
    )
    chat = ChatService(
        **CHAT_CONFIG, senders=1, pauses_seconds=(0, 0, 0), connect=service
    )
    outcomes = chat.deliver(
        make_df(
            spark, "msg_offset BIGINT, message STRING", [(1, "at last"), (2, "never")]
        )
    )
    assert rows_of(outcomes, "status", "error") == [
        ("failed", "HTTPError 429"),
        ("sent", None),
    ]
    connection_ids = [file.name.partition("-")[0] for file in tmp_path.iterdir()]
    assert (len(connection_ids), len(set(connection_ids))) == (3 + 4, 1)


def test_restart_does_not_resend_recorded_deliveries(
    spark, small_data, alerts, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "pricetide.streaming.alerts.ALERTS_PER_SENDER", len(alerts) // 3 + 1
    )
    chat = ChatService(
        **CHAT_CONFIG,
        senders=1,
        connect=make_fake_service(tmp_path, lambda text, attempt: 200),
    )
    job = AlertDelivery(spark, scratch_path(spark, "deliveries"), chat)
    topic = Archive(spark, small_data).topic
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(job.deliveries, "tidy", lambda: 1 / 0)
        job.run(topic)
    assert 0 < job.deliveries.read().count() < len(alerts)
    job.run(topic)
    assert len(list(tmp_path.iterdir())) == job.deliveries.read().count() == len(alerts)


def test_each_alert_is_posted_once_despite_failures(
    spark, small_data, alerts, tmp_path
):
    service = make_fake_service(
        tmp_path, lambda text, attempt: 503 if "Zuvabi" in text else 200
    )
    deliveries = alert_delivery(
        spark,
        small_data,
        ChatService(**CHAT_CONFIG, pauses_seconds=(), connect=service),
    )
    outcomes = {row.msg_offset: (row.status, row.error) for row in deliveries.collect()}
    failed = ("failed", "HTTPError 503")
    sent = ("sent", None)
    assert outcomes == {
        offset: failed if "Zuvabi" in text else sent for offset, text in alerts.items()
    }
    assert set(outcomes.values()) == {failed, sent}

    posts = [json.loads(file.read_text()) for file in tmp_path.iterdir()]
    assert sorted(body["text"] for _, body in posts) == sorted(alerts.values())
    assert {(url, body["chat_id"]) for url, body in posts} == {
        ("https://chat.example/botmade-up-token/send", "42")
    }


def test_token_is_read_from_environment_and_omitted_from_repr(monkeypatch):
    for name, value in zip(("URL", "ID", "TOKEN"), CHAT_CONFIG.values()):
        monkeypatch.setenv(f"PRICETIDE_CHAT_{name}", value)
    chat = ChatService.from_environment()
    assert chat == ChatService(**CHAT_CONFIG)
    assert CHAT_CONFIG["token"] not in repr(chat)


def test_kafka_topic_is_read_from_earliest_offset(spark):
    topic = open_topic(spark, "kafka://one.example:9092,two.example:9092/prices")
    servers = {"kafka.bootstrap.servers": "one.example:9092,two.example:9092"}
    assert topic.source_options() == {
        **servers,
        "subscribe": "prices",
        "startingOffsets": "earliest",
    }
    assert topic.sink_options() == {**servers, "topic": "prices"}
    with pytest.raises(ValueError):
        open_topic(spark, "kafka://one.example:9092")


def test_kafka_records_preserve_payload_and_get_unique_ordered_offsets(spark):
    sent = to_kafka_records(
        make_df(spark, "batch_id STRING, payload STRING", [("b", "Tã 🚨")])
    ).first()
    # The last value is deliberately not UTF-8.
    records = [(sent.value.encode(), 1, 0), (b"{}", 0, 1), (b"\xff", 1, 1)]
    kafka_df = make_df(
        spark, "value BINARY, partition INT, offset BIGINT", records
    ).selectExpr("*", "now() AS timestamp")
    messages = from_kafka_records(kafka_df)
    assert sent.key == "b"
    assert messages.dtypes == make_df(spark, schemas.MESSAGES, []).dtypes
    sorted_df = messages.dropDuplicates(["msg_offset"]).orderBy("msg_offset")
    assert [row.payload for row in sorted_df.collect()] == ["Tã 🚨", "{}", None]


def test_rejects_kafka_partition_that_would_cause_offset_collisions(spark):
    record = make_df(
        spark,
        "value BINARY, partition INT, offset BIGINT",
        [(b"{}", MAX_KAFKA_PARTITIONS, 0)],
    )
    with pytest.raises(PySparkException, match="at most"):
        from_kafka_records(record.selectExpr("*", "now() AS timestamp")).collect()
