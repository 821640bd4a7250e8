from hashlib import sha256

import pyarrow.parquet as pq
import pytest

from pricetide.llm import queries
from pricetide.llm.__main__ import main
from pricetide.llm.corpus import read_table
from pricetide.llm.pii_patterns import PII_KINDS, pattern_spans
from pricetide.llm.specification import load_query_sql
from tests.comparison import assert_same_table, run_sql
from tests.frames import rows_of


@pytest.mark.parametrize(
    "query",
    [
        queries.exact_duplicate_groups,
        queries.language_model_scores,
        queries.near_duplicate_groups,
        queries.repeated_passages,
        queries.url_verdicts,
    ],
)
def test_query_matches_reference_sql(spark, small_data, query):
    expected = run_sql(small_data, load_query_sql(query))
    assert_same_table(query(spark, small_data).select(expected.column_names), expected)


def test_conversation_digests_match_reference_sql(spark, small_data):
    expected = run_sql(
        small_data,
        f"WITH turns AS (FROM conversations) {load_query_sql(queries.conversation_digests)}",
    )
    digests = queries.conversation_digests(
        read_table(spark, small_data, "conversations")
    )
    assert_same_table(digests.select(expected.column_names), expected)


def test_long_conversation_digest_preserves_turn_order(spark):
    """The conversation turns are synthetic test data."""
    columns = (
        "BIGINT(NULL) AS conv_id",
        "id AS turn",
        "'assistant' AS role",
        "hex(id) AS text",
    )
    turns = spark.range(2500).selectExpr(*columns)
    digest = sha256("".join(f"{turn:X}" for turn in range(2500)).encode()).hexdigest()
    assert rows_of(queries.conversation_digests(turns), "n_turns", "loss_sha256") == [
        (2500, digest)
    ]


def test_cli_writes_query_result(spark, small_data, tmp_path):
    main(["url_verdicts", small_data, f"{tmp_path}/verdicts"])
    assert rows_of(spark.read.parquet(f"{tmp_path}/verdicts")) == rows_of(
        queries.url_verdicts(spark, small_data)
    )


def test_pii_spans_are_counted_and_listed_by_kind(spark, small_data):
    texts = {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{small_data}/documents.parquet").to_pylist()
    }
    actual = queries.personal_data(spark, small_data).collect()
    assert len(actual) == len(texts) and any(row.spans for row in actual)
    for row in actual:
        spans = pattern_spans(texts[row.doc_id])
        serialized_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert [row[f"n_{kind}"] for kind in PII_KINDS] == [
            sum(span.kind == kind for span in spans) for kind in PII_KINDS
        ]
        assert (
            row.base_sha256 == sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))


def test_language_mixture_matches_target_weights(spark, medium_data):
    rates = queries.language_mixture(spark, medium_data).join(
        read_table(spark, medium_data, "documents"), "doc_id"
    )
    tokens = dict(
        rows_of(
            rates.selectExpr("lang", "rate * n_tokens AS tokens").groupBy("lang").sum()
        )
    )
    shares = {
        language: count / sum(tokens.values()) for language, count in tokens.items()
    }
    assert shares == pytest.approx(queries.LANGUAGE_WEIGHTS, abs=0.03)
