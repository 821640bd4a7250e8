"""Test ties, nulls and boundary values against hand-computed results, with and without broadcast joins."""

from datetime import date, datetime, timedelta

import pytest

from pricetide import schemas
from pricetide.analytics import queries as analytics
from pricetide.quality import queries as quality
from pricetide.semantic.queries import floor_board
from pricetide.warehouse.queries import dim_product_current
from tests.frames import make_df, make_raw_event, rows_of

TABLES = {
    "raw": ("raw_price_events", schemas.RAW_EVENTS),
    "corrections": ("raw_price_corrections", schemas.CORRECTIONS),
    "control": ("batch_control", schemas.BATCH_CONTROL),
    "runs": ("scrape_runs", schemas.SCRAPE_RUNS),
    "hosts": ("marketplaces", schemas.MARKETPLACES),
}


@pytest.fixture(params=["broadcast", "shuffled"])
def answer(request, spark, tmp_path):
    """Return a function that runs a query on tables containing only the given rows."""
    if request.param == "shuffled":
        request.getfixturevalue("as_at_scale")

    def run_query(query, **tables):
        for alias, rows in tables.items():
            table_name, schema = TABLES[alias]
            make_df(spark, schema, rows).coalesce(1).write.parquet(
                f"{tmp_path}/{table_name}.parquet"
            )
        return query(spark, str(tmp_path))

    return run_query


def at(minutes: float = 0, microseconds: int = 0) -> datetime:
    return datetime(2026, 3, 10, 10) + timedelta(
        minutes=minutes, microseconds=microseconds
    )


def scraper_try(batch, tick=0, number=1, finished=1, sent=2) -> tuple:
    return (
        batch,
        number,
        None if tick is None else at(tick),
        at(),
        None if finished is None else at(finished),
        sent,
    )


def test_schedule_gap_spans_failed_and_missing_ticks(answer):
    ticks = {
        "a": 0,
        "held": 15,
        "late": 59,
        "b": 60,
        "beside b": 60,
        "last": 75,
        "by hand": None,
    }
    runs = [
        *(scraper_try(batch, tick) for batch, tick in ticks.items()),
        scraper_try("held", 15, number=2),
    ]
    control_rows = [("a", "DONE", at()), ("b", "DONE", at()), ("held", "done", at())]
    gaps_df = answer(quality.schedule_gaps, runs=runs * 2, control=control_rows)
    assert rows_of(gaps_df) == [(at(15), at(45), 3, 2), (at(75), at(75), 1, 1)]


def test_batch_gate_allows_wait_of_at_most_300_seconds(answer):
    runs = [
        *map(scraper_try, "abcde"),
        scraper_try("a"),
        scraper_try("e", number=2, finished=None),
    ]
    control_rows = [
        ("a", "DONE", at(6)),
        ("b", "DONE", at(6, 1)),
        ("c", "DONE", at(0)),
        ("d", None, at()),
    ]
    control_rows += [("e", "DONE", at()), ("unlogged", "DONE", at())]
    outcomes_df = answer(quality.batch_gate_outcomes, runs=runs, control=control_rows)
    assert rows_of(outcomes_df, "batch_id", "tries", "outcome", "wait_micros") == [
        ("a", 1, "passed", 300_000_000),
        ("b", 1, "timed_out", 300_000_001),
        ("c", 1, "passed", -60_000_000),
        ("d", 1, "never_done", None),
        ("e", 2, "not_published", None),
    ]


def test_redeliveries_do_not_count_toward_batch_completeness(answer):
    runs = [
        scraper_try("a"),
        scraper_try("b", sent=0),
        scraper_try("b", number=2, sent=1),
        scraper_try("c", sent=0),
    ]
    runs += [scraper_try("d"), scraper_try("d", number=2, sent=None)]
    events = [
        make_raw_event(1, batch="a", price=None),
        make_raw_event(2, batch="a", price=None, landed="2026-03-10 10:00:01"),
    ]
    events += [
        make_raw_event(3, batch="b"),
        make_raw_event(4, batch="c"),
        make_raw_event(5, batch=None),
    ]
    control_rows = [("a", "DONE", at()), ("e", "HOLD", at())]
    assert rows_of(
        answer(
            quality.batch_reconciliation,
            runs=runs * 2,
            raw=events,
            control=control_rows,
        )
    ) == [
        ("a", 2, 2, 1, True, 1, "short"),
        ("b", 1, 1, 1, False, 0, "complete"),
        ("c", 0, 1, 1, False, 0, "excess"),
        ("d", None, 0, 0, False, 0, "unknown"),
        ("e", None, 0, 0, False, 0, "unknown"),
    ]


def test_landing_delay_exceeds_timeout_starting_at_301_seconds(answer):
    landing_times = ["09:59:59.5", "10:00:00", "10:05:00.9", "10:05:01", "11:00:00"]
    events = [
        make_raw_event(event_id, landed=f"2026-03-10 {time}")
        for event_id, time in enumerate(landing_times)
    ]
    events.append(make_raw_event(9, scraped=None))
    assert rows_of(answer(quality.landing_delay_by_day, raw=events)) == [
        (date(2026, 3, 10), 6, 1, 1, 300, 3600, 3600, 2)
    ]


def test_undercut_is_at_most_80_percent_of_price_with_ties_broken_by_name(answer):
    offers = [
        ("a", 100, " TÃ  x"),
        ("b", 80, "tã x"),
        ("c", 80, "Tã\tx"),
        ("d", 99, "tã x"),
        ("unlisted", 1, "tã x"),
    ]
    offers += [("d", 0, "tã x"), ("a", 100, None), ("b", 1, None)]
    events = [
        make_raw_event(
            event_id, price=price, name=name, product_link=f"https://{host}/"
        )
        for event_id, (host, price, name) in enumerate(offers)
    ]
    undercuts_df = answer(
        analytics.platform_undercuts,
        raw=events,
        hosts=[(host, host.upper()) for host in "abcd"],
    )
    assert rows_of(undercuts_df) == [("tã x", date(2026, 3, 10), "A", 100, "B", 80)]


def test_discount_episode_lasts_while_price_is_at_most_90_percent(answer):
    prices = [100, 90, None, 85, 91, 100, 100, 100, 100, 9]
    events = [
        make_raw_event(event_id, price=price, scraped=str(at(event_id)))
        for event_id, price in enumerate(prices)
    ]
    assert rows_of(answer(analytics.discount_episodes, raw=events)) == [
        ("p", 1, at(1), at(3), at(4), 2, 85),
        ("p", 9, at(9), at(9), None, 1, 9),
    ]


def test_best_hours_rank_by_hits_then_fewest_observations_then_hour(answer):
    observations = [
        (1, 20, 5),
        (2, 20, 5),
        (2, 20, 5),
        (1, 3, 5),
        (2, 3, 6),
        (1, 9, 5),
        (1, 8, 5),
        (1, 1, 6),
        (1, 0, -1),
    ]
    events = [
        make_raw_event(event_id, price=price, scraped=f"2026-03-0{day} {hour:02}:00")
        for event_id, (day, hour, price) in enumerate(observations)
    ]
    best_hours_df = answer(analytics.best_hours_to_buy, raw=events)
    assert rows_of(best_hours_df) == [
        ("p", 1, 20, 2, 2),
        ("p", 2, 8, 1, 1),
        ("p", 3, 9, 1, 1),
    ]


def test_tied_min_prices_share_rank_and_null_price_is_unranked(answer):
    prices = [
        ("a", -5),
        ("b", 70_000),
        ("b", 80_000),
        ("c", 70_000),
        ("d", 2_000_000_000),
        ("e", None),
        (None, 70_001),
    ]
    events = [
        make_raw_event(event_id, product=product, name=product, price=price)
        for event_id, (product, price) in enumerate(prices)
    ]
    ranks = dict(rows_of(answer(floor_board, raw=events), "product_name", "floor_rank"))
    assert ranks == {"a": 1, "b": 2, "c": 2, None: 4, "d": 5, "e": None}


def test_product_name_uses_latest_scrape_with_ties_broken_by_highest_id(answer):
    events = [
        make_raw_event(2, name="tied"),
        make_raw_event(3, name="winner"),
        make_raw_event(1, name="tied", landed="2026-06-01"),
    ]
    events += [
        make_raw_event(8, name="late", scraped="2026-02-01", landed="2026-06-01"),
        make_raw_event(9, scraped=None),
    ]
    products_df = answer(
        dim_product_current, raw=[*events, make_raw_event(10, product=None)]
    )
    assert rows_of(products_df, "product_name", "source_id", "first_seen_at") == [
        ("winner", 3, datetime(2026, 2, 1))
    ]


def test_content_size_uses_first_match_of_highest_priority_unit(answer):
    expected_by_title = {
        "Sữa số 4 1,6kg": ("g", 1600, 1),
        "Tã 9-14kg 80 MIẾNG": ("piece", 80, 20),
        "0.5 lít 200ml": ("ml", 500, 3.2),
        "0g": ("g", 0, None),
        "3 gói 1.234g 1234567ml": (None, None, None),
        None: (None, None, None),
    }
    events = [
        make_raw_event(event_id, name=title, price=3200, pack_quantity=2)
        for event_id, title in enumerate(expected_by_title)
    ]
    assert [
        row[-3:]
        for row in rows_of(answer(analytics.price_per_content_unit, raw=events))
    ] == list(expected_by_title.values())
