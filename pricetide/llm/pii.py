"""PII detection and redaction, using regex patterns for standard formats and a trained tagger for the rest."""

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pricetide.llm.batches import map_chunks
from pricetide.llm.corpus import sample_labelled_documents, texts
from pricetide.llm.pii_patterns import PII_KINDS, Span, pattern_spans
from pricetide.llm.pii_tagger import SNIPPET_LENGTH, Snippet, Tagger

_SPANS_TYPE = "ARRAY<STRUCT<kind: STRING, start: INT, end: INT>>"
_NUMBER_PATTERN = re.compile(r"[0-9]\S*")


def detect_pii(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Return ``doc_id``, ``pattern_spans`` and ``tagged_spans`` for every document, without a shuffle.

    Each span has a ``kind`` and ``start`` and ``end`` offsets in code points. The tagger runs on the full text, and its
    spans are kept only if they do not overlap a pattern match.

    Null and empty texts have no spans, and long texts are processed in overlapping windows. Rows with a null id are
    dropped, ids are deduplicated, other columns are ignored, and empty input produces an empty result.
    """

    def detect_chunk(chunk: pa.RecordBatch) -> tuple:
        return chunk["doc_id"], *zip(*_detect_spans(chunk["text"].to_pylist(), tagger))

    return map_chunks(
        texts(docs),
        detect_chunk,
        f"doc_id BIGINT, pattern_spans {_SPANS_TYPE}, tagged_spans {_SPANS_TYPE}",
    )


def redact(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Return ``doc_id`` and ``text``, replacing each ``detect_pii`` span with a placeholder such as ``<email>``."""

    def redact_chunk(chunk: pa.RecordBatch) -> tuple:
        raw_texts = chunk["text"].to_pylist()
        detections = _detect_spans(raw_texts, tagger)
        return chunk["doc_id"], [
            _mask_spans(text, matched + tagged)
            for text, (matched, tagged) in zip(raw_texts, detections)
        ]

    return map_chunks(texts(docs), redact_chunk, "doc_id BIGINT, text STRING")


def label_by_patterns(docs: DataFrame, max_documents: int = 20_000) -> DataFrame:
    """Build training data from an unannotated corpus by labelling up to ``max_documents`` texts with pattern spans."""
    corpus = texts(docs)

    def label_chunk(chunk: pa.RecordBatch) -> tuple:
        return chunk["text"], [
            pattern_spans(text) for text in chunk["text"].to_pylist()
        ]

    sample = sample_labelled_documents(corpus, corpus.select("doc_id"), max_documents)
    return map_chunks(sample, label_chunk, f"text STRING, spans {_SPANS_TYPE}")


def train_tagger(
    labelled: DataFrame,
    kinds: Sequence[str] = PII_KINDS,
    max_snippets: int = 4096,
    steps: int = 250,
) -> Tagger:
    """Train a tagger on rows with a ``text`` and all its ``spans``, ignoring other kinds and out-of-bounds spans.

    Executors extract short snippets around the spans, plus negative examples around other numbers and the start of each
    text. At most ``max_snippets`` are sampled by hash and collected to the driver to fit the network.
    """

    def extract_chunk_snippets(chunk: pa.RecordBatch) -> tuple:
        extracted = [
            snippet
            for row in chunk.to_pylist()
            for snippet in _extract_snippets(row["text"], row["spans"] or [], kinds)
        ]
        return [text for text, _ in extracted], [spans for _, spans in extracted]

    is_in_bounds = (
        "span -> 0 <= span.start AND span.start < span.end AND span.end <= length(text)"
    )
    rows = labelled.filter("text IS NOT NULL").selectExpr(
        "text", f"filter(spans, {is_in_bounds}) AS spans"
    )
    snippets = map_chunks(
        rows, extract_chunk_snippets, f"text STRING, spans {_SPANS_TYPE}"
    )
    # Positive snippets are rare, so they get the highest sampling weight. Plain prose is easy, so it gets the lowest.
    inverse_weight = (
        "CASE WHEN size(spans) > 0 THEN 1 WHEN text RLIKE '[0-9]' THEN 8 ELSE 128 END"
    )
    sampling_key = expr(f"pmod(xxhash64(text), {2**40}) * {inverse_weight}")
    sampled = snippets.orderBy(sampling_key, "text").take(max_snippets)
    positive = [
        (text, [Span(*span) for span in spans]) for text, spans in sampled if spans
    ]
    negative = [(text, []) for text, spans in sampled if not spans]
    return Tagger(kinds).fit(positive + negative[: len(positive) // 2], steps)


def _detect_spans(
    raw_texts: list[str], tagger: Tagger
) -> Iterator[tuple[list[Span], list[Span]]]:
    for text, tagged in zip(raw_texts, tagger.spans(raw_texts)):
        matched = pattern_spans(text)
        is_matched = np.zeros(len(text) if tagged else 0, bool)
        for span in matched:
            is_matched[span.start : span.end] = True
        yield matched, [
            span for span in tagged if not is_matched[span.start : span.end].any()
        ]


def _mask_spans(text: str, spans: list[Span]) -> str:
    """Replace spans with placeholders. Overlapping spans are merged and use the first span's kind."""
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind}>"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


def _extract_snippets(
    text: str, labels: list[dict], kinds: Sequence[str]
) -> Iterator[Snippet]:
    spans = [
        Span(label["kind"], label["start"], label["end"])
        for label in labels
        if label["kind"] in kinds
    ]
    char_to_span = np.full(len(text), -1)
    for index, span in enumerate(spans):
        char_to_span[span.start : span.end] = index
    number_starts = [
        number.start()
        for number in _NUMBER_PATTERN.finditer(text)
        if char_to_span[number.start()] < 0
    ]
    for position in sorted({0, *number_starts, *(span.start for span in spans)}):
        offset = max(position - 4 - position % 24, 0)
        overlapping = (
            spans[index]
            for index in np.unique(char_to_span[offset : offset + SNIPPET_LENGTH])
            if index >= 0
        )
        clipped = [
            Span(kind, max(start - offset, 0), min(end - offset, SNIPPET_LENGTH))
            for kind, start, end in overlapping
        ]
        yield text[offset : offset + SNIPPET_LENGTH], clipped
