"""Exact deduplication in stages: match on length, then on prefix hash, then on SHA-256."""

from hashlib import sha256

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from pricetide.llm.batches import map_chunks
from pricetide.llm.corpus import ascii_lower, texts
from pricetide.operators.joins import prefilter_by_bitmap, with_group_aggregates
from pricetide.sources.scratch import materialize


def find_exact_duplicates(docs: DataFrame, prefix_length: int = 64) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size`` and ``kept`` for every document.

    Texts are duplicates if they are identical after ASCII lowercasing; the largest id in each group is kept. Only
    documents that share both their length and their first ``prefix_length`` characters with another are hashed in
    full. Text is never shuffled, and large duplicate groups are spread across tasks.

    Null and empty texts form one group. Rows with a null id are dropped, duplicate ids count once, other columns are
    ignored, and empty input returns an empty result.
    """
    corpus = texts(docs)
    prefix_expr = ascii_lower(f"left(text, {prefix_length:d})")
    fingerprints = corpus.selectExpr(
        "doc_id", "octet_length(text) AS size", f"xxhash64({prefix_expr}) AS prefix"
    )

    candidates = fingerprints = materialize(fingerprints)
    for keys in (["size"], ["size", "prefix"]):
        candidates = materialize(
            with_group_aggregates(candidates, keys, "doc_id", "group_size > 1").drop(
                "group_size"
            )
        )
    digests = materialize(
        text_digests(prefilter_by_bitmap(corpus, candidates, "doc_id"))
    )
    duplicates = with_group_aggregates(
        digests, ["text_sha256"], "doc_id", "group_size > 1", keep_id="max(doc_id)"
    )

    return fingerprints.join(duplicates, "doc_id", "left").selectExpr(
        "doc_id",
        "coalesce(keep_id, doc_id) AS keep_id",
        "coalesce(group_size, 1) AS group_size",
        "coalesce(keep_id = doc_id, true) AS kept",
    )


def text_digests(corpus: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``text_sha256``, the hex digest of the ASCII-lowercased text."""

    def hash_chunk(chunk: pa.RecordBatch) -> tuple:
        lowercased = pc.ascii_lower(chunk["text"]).cast(pa.binary()).to_pylist()
        return chunk["doc_id"], [sha256(text).hexdigest() for text in lowercased]

    return map_chunks(corpus, hash_chunk, "doc_id BIGINT, text_sha256 STRING")
