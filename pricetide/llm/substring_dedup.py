"""Substring deduplication: remove passages that appear in an earlier document, using one FM-index per shard.

Searching every shard for every document would take quadratic time, so the data is sharded by content. The *anchor* of a
word window is its minimizer, the smallest of its n-gram hashes, so identical windows have the same anchor. Consecutive
windows with the same anchor form a *passage*, and passages are partitioned into shards by anchor. Each shard indexes
its passages, then queries the index for the longest match at each word against documents with a smaller id.

Passages are shuffled as hashes. Their text is fetched only if another document shares their anchor, and only once per
distinct passage.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from pricetide.functions import aliased_columns
from pricetide.llm.batches import (
    Batches,
    Columns,
    to_list_array,
    map_chunks,
    map_partitions,
)
from pricetide.llm.corpus import texts, with_text
from pricetide.llm.fm_index import FmIndex
from pricetide.llm.words import TokenizedTexts, group_indices
from pricetide.operators.joins import (
    skew_aware_join,
    materialize_unless_small,
    with_group_aggregates,
)
from pricetide.sources.scratch import materialize

_ANCHOR_WORDS = 8
_MATCH_SCHEMA = "passage BIGINT, skipped INT, matched INT"


def remove_duplicate_substrings(
    docs: DataFrame, window: int = 50, shard_words: int = 500_000
) -> DataFrame:
    """Remove duplicate passages and return ``doc_id``, ``n_words``, ``n_removed``, ``removed`` and ``text``.

    A word is removed if it is part of ``window`` consecutive words that also appear in a document with a smaller id.
    Words are split on ASCII whitespace and compared without normalization, always against the original input.
    ``removed`` lists the ``start`` and ``end`` word offsets of the removed spans. ``text`` is the remaining words,
    joined by single spaces. Each index holds about ``shard_words`` words, and at most twice as many.

    Null and empty texts have no words. Repeats within one document are kept, and the first of several identical
    documents is left intact. Rows with a null id are dropped, ids are deduplicated, other columns are ignored, and
    empty input produces an empty result.
    """
    corpus = texts(docs)
    spans = _find_duplicate_spans(corpus, window, shard_words)
    spans = materialize(
        spans.groupBy("doc_id").agg(
            *aliased_columns(spans="collect_list(struct(start, end))")
        )
    )
    schema = "doc_id BIGINT, n_words BIGINT, n_removed BIGINT, removed ARRAY<STRUCT<start: INT, end: INT>>, text STRING"
    return map_chunks(corpus.join(spans, "doc_id", "left"), _remove_spans, schema)


def _find_duplicate_spans(
    corpus: DataFrame, window: int, shard_words: int
) -> DataFrame:
    """Return ``doc_id``, ``start`` and ``end`` for each duplicate span. Spans may overlap."""
    schema = "doc_id BIGINT, start INT, words INT, anchor BIGINT, passage BIGINT"
    occurrences = materialize(
        map_chunks(corpus, lambda chunk: _extract_passages(chunk, window), schema)
    )
    candidates = with_group_aggregates(
        occurrences,
        ["anchor"],
        "doc_id",
        "is_shared",
        is_shared="min(doc_id) < max(doc_id)",
    )
    candidates = materialize(candidates.select(occurrences.columns))

    passages = candidates.groupBy("passage", "anchor", "words")
    passages = passages.agg(
        *aliased_columns(copies="count(*)", first="min(struct(doc_id, start))")
    )
    passages = materialize(passages.selectExpr("* EXCEPT (first)", "first.*"))
    matches = _find_passage_matches(corpus, passages, window, shard_words).groupBy(
        "passage"
    )
    # All windows in a passage overlap, so its matches merge into one contiguous span.
    matches = matches.agg(
        *aliased_columns(match_start="min(skipped)", match_end="max(skipped + matched)")
    )

    passage_matches = passages.selectExpr(
        "passage", "copies", "doc_id AS first_doc"
    ).join(matches, "passage", "left")
    spans = skew_aware_join(
        candidates,
        materialize_unless_small(passage_matches),
        ["passage"],
        "doc_id",
        "inner",
        counts="copies",
    ).selectExpr(
        "doc_id",
        "start + IF(doc_id > first_doc, 0, match_start) AS start",
        "start + IF(doc_id > first_doc, words, match_end) AS end",
    )
    return spans.filter("start IS NOT NULL")


def _find_passage_matches(
    corpus: DataFrame, passages: DataFrame, window: int, shard_words: int
) -> DataFrame:
    """Find the parts of each passage that appear in a document earlier than its first full occurrence."""
    with_anchor_sizes = materialize(
        with_group_aggregates(
            passages, ["anchor"], "passage", anchor_words="sum(words)"
        )
    )
    shardable_passages = _with_passage_text(
        with_anchor_sizes.filter(f"anchor_words <= {shard_words:d}"), corpus
    )
    shard_matches = map_partitions(
        shardable_passages.repartition("anchor").sortWithinPartitions("anchor"),
        lambda batches: (
            _search_shard(shard, window) for shard in _iter_shards(batches, shard_words)
        ),
        _MATCH_SCHEMA,
    )

    # Skewed anchors have more passages than fit in one shard, so distribute their windows individually by content hash.
    skewed_passages = _with_passage_text(
        with_anchor_sizes.filter(f"anchor_words > {shard_words:d}"), corpus
    )
    schema = "doc_id BIGINT, passage BIGINT, skipped INT, content BIGINT"
    windows = materialize(
        map_chunks(skewed_passages, lambda chunk: _hash_windows(chunk, window), schema)
    )
    windows = with_group_aggregates(
        windows, ["content"], "passage", "group_size > 1", first_doc="min(doc_id)"
    )
    return shard_matches.union(
        windows.filter("doc_id > first_doc").selectExpr(
            "passage", "skipped", f"{window:d}"
        )
    )


def _extract_passages(chunk: pa.RecordBatch, window: int) -> Columns:
    words = TokenizedTexts(chunk["text"])
    rows, offsets = group_indices(np.maximum(words.counts - window + 1, 0))
    first_word = words.bounds[rows] + offsets

    ngram_size = min(_ANCHOR_WORDS, window)
    ngrams_per_window = window - ngram_size + 1
    ngram_starts = np.arange(max(len(words.starts) - ngram_size + 1, 0))
    anchors = _sliding_minimum(
        words.sequence_hashes(ngram_starts, ngram_starts + ngram_size),
        ngrams_per_window,
    )[first_word]

    run_starts = np.flatnonzero((offsets == 0) | (anchors != np.roll(anchors, 1)))
    # Periodic text can keep the same anchor indefinitely. Split long runs so every passage is shorter than two windows.
    run_indices, split_indices = group_indices(
        -(-np.diff(run_starts, append=len(anchors)) // ngrams_per_window)
    )
    starts = run_starts[run_indices] + split_indices * ngrams_per_window
    lengths = np.diff(starts, append=len(anchors)) + window - 1
    hashes = words.sequence_hashes(first_word[starts], first_word[starts] + lengths)
    return (
        chunk["doc_id"].take(rows[starts]),
        offsets[starts],
        lengths,
        anchors[starts].view(np.int64),
        hashes.view(np.int64),
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _with_passage_text(passages: DataFrame, corpus: DataFrame) -> DataFrame:
    """Extract the ``text`` of each passage from the first document that contains it."""

    def extract_text(chunk: pa.RecordBatch) -> Columns:
        words = TokenizedTexts(chunk["text"])
        passage_refs = chunk["wanted"].flatten()
        rows = chunk["wanted"].value_parent_indices().to_numpy()
        first_word = words.bounds[rows] + passage_refs.field("start").to_numpy()
        starts = words.starts[first_word]
        ends = words.ends[first_word + passage_refs.field("words").to_numpy() - 1]
        passage_texts = [
            words.data[start:end] for start, end in zip(starts.tolist(), ends.tolist())
        ]
        return (
            chunk["doc_id"].take(rows),
            *(passage_refs.field(name) for name in ("passage", "anchor", "words")),
            passage_texts,
        )

    by_document = passages.groupBy("doc_id").agg(
        *aliased_columns(wanted="collect_list(struct(passage, anchor, start, words))")
    )
    schema = "doc_id BIGINT, passage BIGINT, anchor BIGINT, words INT, text STRING"
    return map_chunks(with_text(by_document, corpus), extract_text, schema)


def _iter_shards(batches: Batches, shard_words: int) -> Batches:
    """Rebatch passages sorted by anchor into shards, ending each after the anchor that reaches ``shard_words``."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        while len(buffer):
            anchors = buffer["anchor"].to_numpy()
            cumulative_words = np.cumsum(buffer["words"].to_numpy())
            boundary_anchor = anchors.take(
                np.searchsorted(cumulative_words, shard_words), mode="clip"
            )
            if boundary_anchor == anchors[-1]:
                break
            end = np.searchsorted(anchors, boundary_anchor, side="right")
            yield buffer.slice(0, end)
            buffer = buffer.slice(end)
    if buffer:
        yield buffer


def _search_shard(shard: pa.RecordBatch, window: int) -> Columns:
    """Return the left-maximal matches of at least ``window`` words."""
    words = TokenizedTexts(shard["text"])
    symbols = words.strings().dictionary_encode().indices.to_numpy()
    doc_ranks = np.unique(shard["doc_id"].to_numpy(), return_inverse=True)[1]
    lengths = FmIndex(symbols, words.bounds, doc_ranks).matching_statistics(
        symbols, words.bounds, below=doc_ranks
    )
    rows, offsets = group_indices(words.counts)
    is_maximal_match = (lengths >= window) & (
        (offsets == 0) | (np.roll(lengths, 1) <= lengths)
    )
    return (
        shard["passage"].take(rows[is_maximal_match]),
        offsets[is_maximal_match],
        lengths[is_maximal_match],
    )


def _hash_windows(chunk: pa.RecordBatch, window: int) -> Columns:
    words = TokenizedTexts(chunk["text"])
    rows, offsets = group_indices(words.counts - window + 1)
    first_word = words.bounds[rows] + offsets
    hashes = words.sequence_hashes(first_word, first_word + window).view(np.int64)
    return chunk["doc_id"].take(rows), chunk["passage"].take(rows), offsets, hashes


def _remove_spans(chunk: pa.RecordBatch) -> Columns:
    words = TokenizedTexts(chunk["text"])
    spans = chunk["spans"].flatten()
    total_words = len(words.starts)
    first_word = words.bounds[chunk["spans"].value_parent_indices().to_numpy()]
    start_counts, end_counts = (
        np.bincount(first_word + offsets.to_numpy(), minlength=total_words + 1)
        for offsets in spans.flatten()
    )
    is_removed = np.cumsum(start_counts - end_counts) > 0

    retained_indices = np.flatnonzero(~is_removed[:total_words])
    retained_bounds = np.searchsorted(retained_indices, words.bounds)
    retained_text = pc.binary_join(
        to_list_array(words.strings().take(retained_indices), retained_bounds), " "
    )
    removed_spans = _mask_to_spans(is_removed, words.bounds)
    return (
        chunk["doc_id"],
        words.counts,
        words.counts - np.diff(retained_bounds),
        removed_spans,
        retained_text,
    )


def _mask_to_spans(mask: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    """Convert a word mask to spans for each text. ``mask`` must have one element per word plus a trailing False."""
    is_continuation = mask & np.roll(mask, 1)
    is_continuation[bounds] = False
    starts = np.flatnonzero(mask & ~is_continuation)
    ends = np.flatnonzero(np.roll(mask, 1) & ~is_continuation)
    span_bounds = np.searchsorted(starts, bounds)
    text_offsets = np.repeat(bounds[:-1], np.diff(span_bounds))
    span_fields = [
        (positions - text_offsets).astype(np.int32) for positions in (starts, ends)
    ]
    return to_list_array(
        pa.StructArray.from_arrays(span_fields, ["start", "end"]), span_bounds
    )
