"""Detect benchmark items in training documents, so that a model is not evaluated on its training data."""

from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame

from pricetide.functions import aliased_columns
from pricetide.llm.batches import map_chunks
from pricetide.llm.containment_index import ContainmentIndex
from pricetide.llm.corpus import texts
from pricetide.sources.scratch import materialize

# Index overhead of one item's signature, independent of its text length.
_SIGNATURE_BYTES = 1536


def detect_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_bytes: int = 2**26,
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``item_ids`` and the maximum ``containment`` (0 if no match) per document.

    A document is contaminated by an item (``item_id``, ``text``) if it contains at least ``threshold`` of the item's
    distinct word shingles, ignoring case and ASCII punctuation. Candidates come from a size-partitioned MinHash
    index and are verified exactly. The benchmark is indexed in blocks of about ``block_bytes``; each block is sent to
    all tasks and matched against the whole corpus, so no text is shuffled.

    Null and empty texts never match. An item shorter than a shingle matches only documents consisting of just that item.
    Duplicate items count once, and an item with a null id flags documents but is omitted from ``item_ids``. Documents
    are deduplicated by id and dropped if it is null. Extra columns are ignored, and either table may be empty.
    """
    corpus_df = texts(docs_df)
    items_df = materialize(
        benchmark_df.selectExpr("BIGINT(item_id) AS item_id", "text")
        .filter("text != ''")
        .distinct()
    )
    total_bytes = (
        items_df.selectExpr(f"sum(octet_length(text) + {_SIGNATURE_BYTES})").first()[0]
        or 0
    )
    num_blocks = total_bytes // block_bytes + 1

    def search_block(block_id: int) -> DataFrame:
        block_items = items_df.filter(
            f"pmod(xxhash64(item_id, text), {num_blocks}) = {block_id}"
        ).toArrow()
        index = ContainmentIndex(
            block_items["text"].combine_chunks(), shingle_words, threshold
        )
        return materialize(
            _search(corpus_df, index, block_items["item_id"].to_pylist())
        )

    matches_by_doc = reduce(
        DataFrame.union, map(search_block, range(num_blocks))
    ).groupBy("doc_id")
    matches_by_doc = matches_by_doc.agg(
        *aliased_columns(
            item_ids="sort_array(collect_set(item_id))", containment="max(containment)"
        )
    )
    return corpus_df.join(matches_by_doc, "doc_id", "left").selectExpr(
        "doc_id",
        "containment IS NOT NULL AS contaminated",
        "coalesce(item_ids, array()) AS item_ids",
        "coalesce(containment, 0D) AS containment",
    )


def _search(
    corpus_df: DataFrame, index: ContainmentIndex, item_ids: list[int]
) -> DataFrame:
    def search_chunk(chunk: pa.RecordBatch) -> tuple:
        doc_ids = chunk["doc_id"].to_pylist()
        matches = [
            (doc_ids[text_index], item_ids[item_index], containment)
            for text_index, item_index, containment in index.search(chunk["text"])
        ]
        return tuple(zip(*matches)) or ([], [], [])

    return map_chunks(
        corpus_df, search_chunk, "doc_id BIGINT, item_id BIGINT, containment DOUBLE"
    )
