from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal
from itertools import product

import pytest

from pricetide.functions import clock, listings, prices, quoted
from pricetide.functions.json_values import (
    int32,
    json_type,
    json_object_schema,
    json_value_text,
    extract_top_level_value,
    with_parsed_json,
)
from tests.frames import evaluate_expression, make_df


def evaluate_cases(spark, expression, column, cases: dict) -> dict:
    return dict(zip(cases, evaluate_expression(spark, expression, column, cases)))


def test_pack_quantity_uses_first_matching_pattern(spark):
    cases = {
        "Combo 3 bỉm": 3,
        "Mua 2 tặng 1": 2,
        "LỐC 4 hộp": 4,
        "Khăn ướt x 5": 5,
        "6 gói khăn": 6,
        "Bỉm Max 24 combo 3": 24,
        "Sữa 800g": 1,
        "Tã x0": 0,
        "Thùng １２ lon": 12,
        "x\U0001d7d7": 9,
        "x99999999999999999999": None,
        "": 1,
        None: 1,
    }
    assert (
        evaluate_cases(spark, listings.pack_quantity("title"), "title STRING", cases)
        == cases
    )


def test_whole_word_pack_quantity_ignores_matches_inside_words(spark):
    cases = {
        "Max 500ml combo 2": 2,
        "x3": 3,
        "12 long vũ": 1,
        "(4hộp)": 4,
        "reset 5": 1,
        "x12a x7": 7,
    }
    assert (
        evaluate_cases(
            spark,
            listings.pack_quantity("title", whole_words=True),
            "title STRING",
            cases,
        )
        == cases
    )


def test_stated_pack_quantity_must_be_int32(spark):
    cases = {
        None: 1,
        "3": 3,
        "0": 0,
        "-2": -2,
        "3.0": None,
        "hai": None,
        "": None,
        "2147483648": None,
    }
    assert (
        evaluate_cases(
            spark, listings.parse_stated_pack_quantity("text"), "text STRING", cases
        )
        == cases
    )


def test_link_host_requires_https_url_with_path(spark):
    cases = {
        "https://a.example/x/y": "a.example",
        "https://a.example": None,
        "http://a.example/": None,
        "https:///": "",
    }
    assert (
        evaluate_cases(spark, listings.link_host("link"), "link STRING", cases) == cases
    )


def test_unit_prices_are_rounded_half_away_from_zero(spark):
    pairs = list(
        product(
            (1, -1, 5, 289_000, 2**31 - 1, -(2**31)), (1, -1, 3, 8, -8, 200, 2**31 - 1)
        )
    )
    df = make_df(spark, "price INT, pack INT", [*pairs, (5, 0), (5, None), (None, 2)])
    expected = [
        (Decimal(price) / pack).quantize(Decimal("0.01"), ROUND_HALF_UP)
        for price, pack in pairs
    ]
    actual = df.selectExpr(prices.unit_price("price", "pack")).collect()
    assert [row[0] for row in actual] == [*expected, None, None, None]


def test_parse_timestamp_requires_exact_format(spark):
    invalid = [
        "2026-02-30 10:00:00",
        "2026-03-08T02:30:00",
        "2026-03-08 24:00:00",
        "2026-03-08 02:30:00\n",
        "2026-03-08",
    ]
    cases = {
        "2026-03-08 02:30:00": datetime(2026, 3, 8, 2, 30),
        **dict.fromkeys(invalid),
    }
    assert (
        evaluate_cases(spark, clock.parse_timestamp("text"), "text STRING", cases)
        == cases
    )


@pytest.mark.parametrize(
    ("grain", "start"),
    [
        ("hour", "2026-03-08 02:00"),
        ("day", "2026-03-08"),
        ("week", "2026-03-02"),
        ("quarter", "2026-01-01"),
    ],
)
def test_periods_ignore_daylight_saving(spark, grain, start):
    starts = evaluate_expression(
        spark,
        clock.period_start("t", grain),
        "t TIMESTAMP_NTZ",
        [datetime(2026, 3, 8, 2, 30)],
    )
    assert starts == [datetime.fromisoformat(start)]


def test_quoted_string_literal_round_trips(spark):
    text = "it's \\n ${spark.app.name} \n 🚨"
    assert spark.range(1).selectExpr(quoted(text)).first()[0] == text


def test_json_parsing_requires_single_valid_object(spark):
    # The malformed inputs are synthetic test data.
    invalid = [
        None,
        "",
        "[{}]",
        "{'a': 1}",
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1},2',
        '{"a": 1,}',
        '{"a": NaN}',
        '{"a": 01}',
    ]
    df = make_df(
        spark, "text STRING", [(text,) for text in [' {"a": 1}\n', "{}", *invalid]]
    )
    parsed_df = with_parsed_json(df, "value", "text", json_object_schema("a"))
    assert [
        row.text
        for row in parsed_df.filter("value IS NOT NULL").select("text").collect()
    ] == [' {"a": 1}\n', "{}"]


def test_json_values_preserve_type_and_number_format(spark):
    cases = {
        "3": ("number", 3, "3"),
        "3.0": ("number", None, "3.0"),
        "12.10": ("number", None, "12.10"),
        "1E3": ("number", None, "1E3"),
        "2147483648": ("number", None, "2147483648"),
        '"3"': ("string", None, "3"),
        '"\\u1ed9"': ("string", None, "ộ"),
        "null": ("null", None, None),
        "true": ("boolean", None, "true"),
    }
    df = make_df(
        spark,
        "text STRING",
        [(f'{{"note": "1.50 \\" 2", "a": {value}}}',) for value in cases],
    )
    parsed_df = with_parsed_json(df, "value", "text", json_object_schema("a"))
    actual = parsed_df.selectExpr(
        json_type("value.a"),
        int32("value.a"),
        json_value_text("value.a", "text", "'$.a'"),
    ).collect()
    assert [tuple(row) for row in actual] == list(cases.values())


def test_top_level_value_fast_path_handles_edge_cases(spark):
    cases = {
        '{"a": 1, "n": 24}': "24",
        '{"a": 1, "n": 24, "b": "}"}': "24",
        '{"n":7}': "7",
        '{"a": 1, "n": 3 }': "3",
        '{"a": 1, "n": -3}': "-3",
        '{"a": 1, "n": 3.5}': "3.5",
        '{"a": 1, "n": "3,4"}': "3,4",
        '{"a": 1, "n": null}': None,
        '{"a": {"b": 1, "n": 5}}': None,
        '{"a": 1, "n": 2, "b": [{"c": 1, "n": 5}]}': "2",
        r'{"a": "1, \"n\": 5"}': None,
        "{}": None,
    }
    assert (
        evaluate_cases(
            spark, extract_top_level_value("text", "n"), "text STRING", cases
        )
        == cases
    )
