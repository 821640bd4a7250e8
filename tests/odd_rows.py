"""Edge-case input rows. All of them, including the malformed payloads, are synthetic test data."""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

ABSENT = object()

PRODUCTS = ["hot"] * 6 + ["", None, "A", "a", "a ", "é", "\U0001f600", "￮", "0", "it's"]
BATCHES = ["hot"] * 4 + [
    None,
    "",
    "b1",
    "B1",
    "o'clock ${x}",
    "price_20261301T000000_1",
    "17",
]
TITLES = [
    None,
    "",
    "  ",
    "Tã quần x0",
    "TÃ QUẦN  Combo ３ ",
    "tã quần combo ３",
    "Max 500ml combo 2",
    "x 99999999999999999999",
    'Sữa "quoted"\\ \n6 gói',
    "Lốc 4",
    "Tã quần \U0001f476 ٤ hộp",
    "khăn",
    "%s %d",
    "flex24 12 long",
]
BRANDS = [ABSENT, None, "", "Zuvabi", "zuvabi ", "No Brand", "Mầm Lụa", 7]
LINKS = [
    ABSENT,
    None,
    "",
    "https://sanmot.example/",
    "https://sanhai.example/a",
    "https://sanba.example/b",
    "https://m.sanmot.example/c",
    "http://sanmot.example/d",
    "https://sanba.example",
    "https:///e",
    "https://other.example/f",
]
PACKS = [
    1,
    1,
    2,
    3,
    8,
    ABSENT,
    None,
    0,
    -8,
    "3",
    "3.0",
    3.0,
    "hai",
    "",
    True,
    2**31,
    -(2**31),
]
PRICES = [
    1000,
    1000,
    900,
    901,
    800,
    2001,
    499,
    299_999,
    300_000,
    1,
    0,
    -5,
    None,
    2**31 - 1,
    -(2**31) + 1,
]
# Covers a DST gap, flash-sale minutes, month and calendar boundaries, and the cutoffs between loads.
TIMES = [
    "2026-03-08 02:30:00",
    "2026-03-31 23:59:59",
    "2026-04-01 00:00:00",
    "2026-04-04 09:00:59",
    "2026-04-05 09:01:00",
    "2026-04-06 12:00:00",
    "2026-04-08 21:00:00",
    "2026-04-15 00:00:00",
    "2026-05-14 00:00:00",
    "2026-05-15 00:00:00",
    "2026-05-31 23:59:59",
    "2026-06-01 00:00:00",
    "2024-01-01 00:00:00",
    "2023-12-31 23:59:59",
    "1969-12-31 23:59:59",
]
MALFORMED_JSON = [
    None,
    "",
    "null",
    "[]",
    "7",
    '"DATA"',
    "{",
    "{}",
    "{'type': 'EOF'}",
    '{"type": "EOF"} x',
    "{},{}",
    "<html>",
]


def write_with_edge_case_rows(source: Path, target: Path) -> None:
    rng = random.Random(7)
    rows_by_table = {
        "raw_price_events": [
            _random_raw_event(rng, event_id) for event_id in range(-20, 400)
        ],
        "batch_control": [
            _random_control_row(rng, batch_id)
            for batch_id in sorted(set(BATCHES) - {None, "b1"})
        ],
        "scrape_runs": [
            _random_scrape_run(rng, batch_id, attempt)
            for batch_id in ("hot", "b1", "B1", "unseen")
            for attempt in (1, 2)
        ]
        * 2,
        "price_messages": [_random_message(rng, index) for index in range(400)],
        "search_responses": [_random_response(rng, index) for index in range(120)] * 2,
        "marketplaces": [],
    }
    events_to_correct = rng.choices(rows_by_table["raw_price_events"], k=150)
    rows_by_table["raw_price_corrections"] = [
        _random_correction(rng, *pair) for pair in enumerate(events_to_correct)
    ]
    for name, rows in rows_by_table.items():
        table = pq.read_table(source / f"{name}.parquet")
        edge_cases = pa.Table.from_pylist(
            [dict(zip(table.column_names, row)) for row in rows], table.schema
        )
        pq.write_table(
            pa.concat_tables([table, edge_cases]), target / f"{name}.parquet"
        )


def as_json(**values) -> str:
    return json.dumps(_drop_absent(values))


def _drop_absent(values: dict) -> dict:
    return {key: value for key, value in values.items() if value is not ABSENT}


def _random_time(rng: random.Random) -> datetime:
    return datetime.fromisoformat(rng.choice(TIMES))


def _random_correction(
    rng: random.Random, correction_id: int, original: tuple
) -> tuple:
    """Return a new version of a raw event, usually with the same scraped_at. Correction timestamps often tie."""
    *updated_fields, scraped_at, consumed_at = _random_raw_event(rng, original[0])
    return (
        correction_id,
        _random_time(rng),
        *updated_fields,
        rng.choice([original[-2]] * 3 + [scraped_at]),
        consumed_at,
    )


def _random_raw_event(rng: random.Random, event_id: int) -> tuple:
    pick = rng.choice
    extra_fields = pick(
        [{}] * 8
        + [{"a.b": [1]}, {"Brand": {"brand": "inner", "pack_quantity": 5}}, {"": False}]
    )
    raw_data = as_json(
        brand=pick(BRANDS),
        unit=pick(["Cái", ABSENT]),
        product_link=pick(LINKS),
        pack_quantity=pick(PACKS),
        **extra_fields,
    )
    event_time = _random_time(rng)
    delay = timedelta(seconds=pick([0, 0.5, -0.5, 300, 300.9, 301, 86_400 * 45]))
    scraped_at = pick([event_time] * 12 + [None])
    return (
        event_id,
        pick(BATCHES),
        raw_data,
        pick(PRODUCTS),
        pick(TITLES),
        pick(PRICES),
        scraped_at,
        event_time + delay,
    )


def _random_control_row(rng: random.Random, batch_id: str) -> tuple:
    return batch_id, {"B1": "done", "17": None}.get(batch_id, "DONE"), _random_time(rng)


def _random_scrape_run(rng: random.Random, batch_id: str, attempt: int) -> tuple:
    scheduled_at = datetime(2026, 1, 31, 22, 7) + timedelta(
        minutes=rng.choice([0, 15, 60, 250_000])
    )
    finished_at, messages_sent = rng.choice(
        [(None, None), (_random_time(rng), 0), (_random_time(rng), 40)]
    )
    return batch_id, attempt, scheduled_at, scheduled_at, finished_at, messages_sent


def _random_message(rng: random.Random, index: int) -> tuple:
    # Generate each payload from one of only 150 seeds to simulate duplicate deliveries.
    pick = random.Random(rng.randrange(150)).choice
    payload = as_json(
        type=pick(["DATA"] * 16 + ["EOF", "EOF", "data", None, ABSENT]),
        batch_id=pick([*BATCHES, 17, "never closed", ABSENT]),
        product_id=pick([*PRODUCTS, 0, ABSENT]),
        product_name=pick([*TITLES, ABSENT]),
        brand=pick(BRANDS),
        pack_quantity=pick(PACKS),
        sale_price=pick([*PRICES, *PRICES, "1000", 1000.0, 2**31, ABSENT]),
        product_link=pick(LINKS),
        scraped_at=pick(
            [
                *TIMES,
                *TIMES,
                None,
                ABSENT,
                "2026-02-30 10:00:00",
                "2026-04-01T10:00:00",
                "2026-4-1 1:2:3",
                5,
            ]
        ),
        timestamp=pick([TIMES[0], "soon", ABSENT]),
    )
    body = MALFORMED_JSON[index] if index < len(MALFORMED_JSON) else payload
    return index * 3, _random_time(rng) + timedelta(microseconds=index), body


def _random_response(rng: random.Random, index: int) -> tuple:
    pick = rng.choice

    def random_item():
        values = {
            "id": pick([1, 2, "1", "", None, ABSENT, 2**40]),
            "name": pick([*TITLES[1:] * 4, None, 5, ABSENT]),
            "brand_name": pick(BRANDS),
            "price": pick(
                [1000, 999.99, -0.9, -7.5, 2**31, 10**20, 1e30, ABSENT] * 8
                + [None, "1000", True]
            ),
            "url_path": pick(["a.html", "", None, ABSENT]),
        }
        return pick([_drop_absent(values)] * 60 + [None, {}, [], "item"])

    results = pick(
        [[random_item() for _ in range(rng.randrange(8))]] * 12
        + [None, {}, "none", ABSENT]
    )
    body = (
        MALFORMED_JSON[index] if index < len(MALFORMED_JSON) else as_json(data=results)
    )
    batch_id = pick(["hot", "hot", "", f"lone {index}"])
    host = pick(["sanmot.example", "other.example"])
    fetched_at = _random_time(rng) + timedelta(milliseconds=pick([0, 999]))
    return (
        index,
        batch_id,
        host,
        pick(["tã", "Tã"]),
        fetched_at,
        pick([200] * 10 + [None, 500]),
        body,
    )
