import json
from datetime import datetime

import pytest

from pricetide import schemas
from pricetide.ingest.batches import (
    get_batch_rows,
    filter_completed_batch_events,
    wait_for_batch,
)
from pricetide.ingest.messages import parse_messages
from pricetide.ingest.producer import publish, replay
from pricetide.ingest.search import (
    ResponseLayout,
    SearchResults,
    normalize_results,
    parse_result_items,
)
from pricetide.sources.archive import Archive
from pricetide.sources.landing import BatchControl
from pricetide.sources.topics import FolderTopic
from pricetide.warehouse.staging import stage
from tests.frames import make_df, make_raw_event, make_raw_df, rows_of
from tests.odd_rows import as_json

NOON = datetime(2026, 3, 10, 12)


@pytest.fixture
def topic(spark, tmp_path):
    return FolderTopic(spark, str(tmp_path / "topic"))


def responses(spark, *records):
    rows = [
        (index, batch_id, "shop.example", "tã", NOON, *response)
        for index, (batch_id, *response) in enumerate(records)
    ]
    return make_df(spark, schemas.SEARCH_RESPONSES, rows)


def test_publishes_single_batch_with_trailing_eof_and_reports_counts(spark, topic):
    item = {"id": 1, "name": "Combo 3 tã", "price": 289000.9, "url_path": "a"}
    valid = as_json(data=[item])
    invalid = as_json(data=[item, {"price": None}])
    responses_df = responses(
        spark,
        ("b", 200, valid),
        ("b", 200, invalid),
        ("b", 503, valid),
        ("other", 200, valid),
    )
    report = publish(responses_df, topic, batch_id="b").report

    assert [
        json.loads(row.payload) for row in topic.read().orderBy("msg_offset").collect()
    ] == [
        {
            "type": "DATA",
            "batch_id": "b",
            "product_id": "1",
            "product_name": "Combo 3 tã",
            "brand": "No Brand",
            "unit": "Cái",
            "pack_quantity": 3,
            "sale_price": 289000,
            "product_link": "https://shop.example/a",
            "scraped_at": "2026-03-10 12:00:00",
        },
        {"type": "EOF", "batch_id": "b", "timestamp": "2026-03-10 12:00:00"},
    ]
    assert rows_of(
        report, "responses", "failed_responses", "dropped_responses", "messages_sent"
    ) == [(3, 1, 1, 1)]


def test_quarantines_invalid_item_and_keeps_valid_items(spark, tmp_path):
    responses_df = responses(
        spark,
        ("b", 200, as_json(data=[{"id": 1}, {"price": "free"}, {"id": 3}, {"id": 4}])),
    )
    results = SearchResults(spark, str(tmp_path))
    results.replace(
        normalize_results(
            responses_df, make_df(spark, schemas.MARKETPLACES, []), first=3
        )
    )
    assert rows_of(results.usable(), "position", "product_id") == [(1, "1"), (3, "3")]
    assert rows_of(results.quarantined(), "position", "problem") == [(2, "bad_price")]


def test_parses_custom_marketplace_layout(spark):
    body = '{"hits": [{"sku": 12.50, "title": "tã", "maker": "A", "amount": 7, "slug": "s"}]}'
    items = parse_result_items(
        responses(spark, ("b", 200, body)),
        layout=ResponseLayout("hits", "sku", "title", "maker", "amount", "slug"),
    )
    assert rows_of(items, "product_id", "product_name", "brand", "sale_price") == [
        ("12.50", "tã", "A", 7)
    ]


def test_replayed_messages_match_stored_events(spark, as_at_scale, odd_data, topic):
    raw = Archive(spark, odd_data).raw_events
    replay(raw, topic)
    parsed_df = parse_messages(topic.read())
    columns = "batch_id product_id product_name brand unit pack_quantity sale_price product_link scraped_at".split()
    assert rows_of(parsed_df.filter("route = 'data'"), *columns) == rows_of(
        stage(raw).filter("batch_id IS NOT NULL"), *columns
    )
    last_routes = {
        row.batch_id: row.route
        for row in parsed_df.orderBy("msg_offset").select("batch_id", "route").collect()
    }
    assert set(last_routes.values()) == {"eof"}


def test_consecutive_load_windows_return_each_completed_event_once(spark):
    events = [
        make_raw_event(1),
        make_raw_event(2, landed="2026-03-12"),
        make_raw_event(3, batch="slow"),
        make_raw_event(4, batch="held"),
    ]
    statuses = [
        ("b", "DONE", NOON),
        ("slow", "DONE", datetime(2026, 3, 11)),
        ("held", "HOLD", NOON),
    ]
    staged = stage(make_raw_df(spark, *events))
    control = make_df(spark, schemas.BATCH_CONTROL, statuses)
    assert rows_of(
        filter_completed_batch_events(staged, control, until="2026-03-11"), "event_id"
    ) == [(1,)]
    assert rows_of(
        filter_completed_batch_events(staged, control, since="2026-03-11"), "event_id"
    ) == [(2,), (3,)]


def test_wait_for_batch_polls_until_done_or_timeout(spark, tmp_path, monkeypatch):
    control = BatchControl(spark, str(tmp_path))
    with pytest.raises(TimeoutError):
        wait_for_batch(control, "b", timeout_seconds=0)
    done_marker = make_df(spark, schemas.BATCH_CONTROL, [("b", "DONE", NOON)])
    monkeypatch.setattr(
        "pricetide.ingest.batches.sleep", lambda seconds: control.upsert(done_marker)
    )
    wait_for_batch(control, "b")


def test_get_batch_rows_returns_incomplete_batch_when_requested_by_id(spark):
    raw = make_raw_df(spark, make_raw_event(1, batch="it's"), make_raw_event(2))
    control = make_df(spark, schemas.BATCH_CONTROL, [])
    assert rows_of(get_batch_rows(raw, control, "it's"), "id", "completed_at") == [
        (1, None)
    ]
    assert get_batch_rows(raw, control).isEmpty()
