"""PII detection and redaction tests. All addresses and numbers are synthetic."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pricetide.llm.bilstm_crf import BiLstmCrf
from pricetide.llm.pii import detect_pii, label_by_patterns, redact, train_tagger
from pricetide.llm.pii_patterns import PII_KINDS, Span, is_plausible, pattern_spans
from pricetide.llm.pii_tagger import STRIDE, Tagger, select_non_overlapping_spans
from tests.frames import make_df, rows_of

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
TEXT_FRAGMENTS = [
    *"a@._ -+(é7",
    "b.c",
    "@d.e",
    "1.2.",
    "256",
    "000",
    "4111 1111 1111 1111",
    "+1 555 010",
]


def random_text(rng: random.Random, n_words: int) -> str:
    return " ".join(
        "".join(rng.choices("etaoinshrdlucmé", k=rng.randint(2, 9)))
        for _ in range(n_words)
    )


def generate_fake_pii(rng: random.Random) -> dict[str, str]:
    return {
        "email": f"{random_text(rng, 1).replace('é', 'e')}.{rng.randrange(99)}@mail{rng.randrange(9)}.example.com",
        "ip": ".".join(str(rng.randrange(256)) for _ in range(4)),
        "phone": f"+1 ({rng.randint(200, 999)}) 555-{rng.randrange(10_000):04}",
    }


@pytest.fixture(scope="module")
def tagger(spark) -> Tagger:
    rng = random.Random(1)
    values = [
        value
        for _ in range(100)
        for value in (*generate_fake_pii(rng).values(), str(rng.randrange(10**6)))
    ]
    rows = [
        (doc_id, f"{random_text(rng, 9)} {value} {random_text(rng, 9)}.")
        for doc_id, value in enumerate(values)
    ]
    return train_tagger(
        label_by_patterns(make_df(spark, "doc_id BIGINT, text STRING", rows))
    )


@settings(deadline=None, database=None, max_examples=1500)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=16).map("".join))
def test_linear_time_search_matches_reference_patterns(text):
    matches = (
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    assert pattern_spans(text) == [
        (kind, *match.span()) for kind, match in matches if is_plausible(kind, match[0])
    ]


def test_invalid_matches_are_dropped_without_backtracking():
    text = "1.2.3.255, 1.2.3.256.4, 4111-1111-1111-1111, 4111 1111 1111 1112, +1 234 5678, +1 234 56789"
    assert pattern_spans(text) == [("ip", 0, 9), ("card", 24, 43), ("phone", 79, 91)]
    assert pattern_spans("7" * 300_000 + " " + "a" * 300_000) == []


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = BiLstmCrf(symbols=5, tags=3, hidden=4, embedding=3)
    network.weights = {
        name: rng.normal(0, 0.5, values.shape)
        for name, values in network.weights.items()
    }
    batch = rng.integers(5, size=(6, 2)), rng.integers(3, size=(6, 2))
    loss, gradients = network.loss_and_gradients(*batch)
    for name, values in network.weights.items():
        delta = rng.normal(0, 1e-7, values.shape)
        values += delta
        assert network.loss_and_gradients(*batch)[0] - loss == pytest.approx(
            (gradients[name] * delta).sum(), rel=1e-3
        )
        values -= delta


def test_decoding_returns_most_likely_path():
    rng = np.random.default_rng(1)
    network = BiLstmCrf(symbols=5, tags=3, hidden=4, embedding=3)
    network.weights = {
        name: rng.normal(0, 1, values.shape) for name, values in network.weights.items()
    }
    for symbols in rng.integers(5, size=(5, 4, 1)):
        paths = (np.array(path)[:, None] for path in np.ndindex(3, 3, 3, 3))
        best_path = min(
            paths, key=lambda path: network.loss_and_gradients(symbols, path)[0]
        )
        assert network.decode(symbols).tolist() == best_path.tolist()


def test_span_selection_maximizes_total_weight():
    left = Span("ip", 0, 5)
    middle = Span("card", 4, 9)
    right = Span("ip", 8, 12)
    assert select_non_overlapping_spans(
        [(middle, 5), (left, 3), (right, 3), (right, 2)]
    ) == [left, right]


def test_detects_unseen_obfuscated_pii_across_window_boundaries(tagger):
    rng = random.Random(2)
    texts = []
    expected_spans = []
    for start in range(STRIDE - 60, STRIDE + 40):
        values = generate_fake_pii(rng)
        obfuscated = (
            values["email"].replace("@", " [at] "),
            values["ip"].replace(".", "[.]"),
            values["phone"][3:],
        )
        for kind, value in zip(values, obfuscated):
            texts.append(
                f"{random_text(rng, 150)[: start - 1]} {value} {random_text(rng, 30)}"
            )
            expected_spans.append([(kind, start, start + len(value))])
    assert (
        np.mean(
            [
                actual == expected
                for actual, expected in zip(tagger.spans(texts), expected_spans)
            ]
        )
        >= 0.9
    )
    assert not any(
        tagger.spans(
            [f"{random_text(rng, 200)} {rng.randrange(10**6)} {random_text(rng, 9)}"]
            * 3
        )
    )


def test_detects_and_redacts_both_pattern_and_tagger_spans(documents, tagger):
    docs_df = documents(
        "😀 write to ann.7@mail1.example.com or ring (212) 555-0187 soon"
    )
    row = detect_pii(docs_df, tagger).first()
    assert [list(map(tuple, spans)) for spans in row[1:]] == [
        [("email", 11, 34)],
        [("phone", 43, 57)],
    ]
    assert (
        redact(docs_df, tagger).first().text
        == "😀 write to <email> or ring <phone> soon"
    )


def test_learns_custom_pii_kind_from_labelled_spans(spark):
    rng = random.Random(3)
    rows = [
        (
            f"{'x' * offset} ID-{rng.randint(100, 999)} end",
            [("badge", offset + 1, offset + 7)],
        )
        for offset in range(30)
    ]
    edge_cases = [
        (None, None),
        ("text", None),
        ("text", [("badge", 2, 99), ("other", 0, 1), (None, None, None), None]),
    ]
    train_df = make_df(
        spark,
        "text STRING, spans ARRAY<STRUCT<kind: STRING, start: INT, end: INT>>",
        rows + edge_cases,
    )
    assert train_tagger(train_df, ["badge"], steps=60).spans(["xxx ID-456 end"]) == [
        [("badge", 4, 10)]
    ]


def test_handles_edge_case_rows(awkward, documents, long_text):
    untrained_tagger = train_tagger(label_by_patterns(awkward.limit(0)))
    assert rows_of(detect_pii(awkward, untrained_tagger)) == [
        (doc_id, [], []) for doc_id in range(1, 7)
    ]
    assert detect_pii(
        awkward.limit(0), train_tagger(label_by_patterns(awkward))
    ).isEmpty()
    assert (
        redact(documents(f"{long_text} 10.0.0.1"), Tagger(PII_KINDS)).first().text
        == f"{long_text} <ip>"
    )
