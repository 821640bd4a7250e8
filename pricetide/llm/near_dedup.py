"""Near-duplicate detection with SuperMinHash signatures, LSH banding, exact verification and union-find.

Produces the same connected components as verifying every pair in every bucket, without enumerating the pairs:

1. Documents with identical shingle sets are deduplicated to the one with the smallest id.
2. Documents that share a bucket are grouped by *leader*, the smallest id in any of a document's buckets. Small groups
   share a block, and large ones are split across several. Each block compares its own *members* and merges matches.
3. Where a bucket still spans several components, documents in the smaller components are sent as *probes* to the blocks
   of the larger ones.

A group of near duplicates is resolved in step 2, regardless of its size. Only documents that resemble a group but have
not been linked to it are compared with every member they share a bucket with.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from pricetide.functions import aliased_columns
from pricetide.llm.batches import (
    Batches,
    Columns,
    iter_chunks,
    flatten_list_array,
    map_chunks,
    map_partitions,
    matrix_to_list_array,
)
from pricetide.llm.corpus import texts, with_text
from pricetide.llm.near_links import ComparisonBlock, Candidate
from pricetide.llm.superminhash import compute_band_keys, compute_signatures
from pricetide.llm.words import TokenizedTexts, distinct_per_group
from pricetide.operators.components import find_component_roots
from pricetide.operators.joins import (
    skew_aware_join,
    materialize_unless_small,
    with_group_aggregates,
)
from pricetide.sources.scratch import materialize

# Fixed per-document overhead, added to the shingle count when sizing blocks.
_DOCUMENT_WEIGHT = 100
# One in this many members of a split group also probes another of the group's blocks, which connects the blocks.
_REPRESENTATIVE_INTERVAL = 16


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    bands: int = 36,
    band_slots: int = 6,
    block_shingles: int = 500_000,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every document.

    Texts are ASCII-lowercased and split on ASCII whitespace. Two documents are linked if the Jaccard similarity of
    their shingle sets is at least ``threshold``, verified on the full sets. ``component_id`` is the smallest id in the
    connected component, and that document is kept. With the default bands, a pair shares no bucket with probability
    2e-5 at similarity 0.8 and 4e-8 at 0.85. Each task holds about ``block_shingles`` shingles in memory.

    A text shorter than a shingle yields one shingle. Null and empty texts have none and are never linked. Rows with a
    null id are dropped, duplicate ids count once, other columns are ignored, and empty input returns an empty
    result.
    """
    corpus = texts(docs)
    schema = "doc_id BIGINT, n_shingles BIGINT, content BIGINT, bands ARRAY<BIGINT>"
    signatures = materialize(
        map_chunks(
            corpus,
            lambda chunk: _compute_signatures(chunk, shingle_words, bands, band_slots),
            schema,
        )
    )

    fingerprints = signatures.filter("n_shingles > 0").selectExpr(
        "doc_id", "content", "bands[0] AS first_band"
    )
    duplicates = with_group_aggregates(
        fingerprints,
        ["content", "first_band"],
        "doc_id",
        "group_size > 1",
        original="min(doc_id)",
    )
    duplicates = materialize(
        duplicates.filter("doc_id > original").select("doc_id", "original")
    )
    deduplicated = signatures.filter("n_shingles > 0").join(
        duplicates, "doc_id", "left_anti"
    )

    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    roots = _find_components(
        corpus, deduplicated, shingle_words, exact_threshold, block_shingles
    )
    nodes = signatures.join(duplicates, "doc_id", "left").selectExpr(
        "doc_id", "n_shingles", "nvl(original, doc_id) AS node"
    )
    return skew_aware_join(nodes, roots, ["node"], spread_by="doc_id").selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(root, node) AS component_id",
        "doc_id = coalesce(root, node) AS kept",
    )


def _find_components(
    corpus: DataFrame,
    signatures: DataFrame,
    shingle_words: int,
    threshold: Fraction,
    block_shingles: int,
) -> DataFrame:
    """Return ``node`` and ``root`` for each document in ``signatures`` that is connected to one with a smaller id."""
    bucket_entries = signatures.selectExpr("doc_id", "explode(bands) AS bucket")
    bucket_entries = materialize(
        with_group_aggregates(
            bucket_entries, ["bucket"], "doc_id", "group_size > 1", leader="min(doc_id)"
        )
    )
    docs_with_leader = materialize(
        bucket_entries.groupBy("doc_id")
        .agg(*aliased_columns(leader="min(leader)"))
        .join(signatures, "doc_id")
    )
    candidates = materialize(
        with_text(docs_with_leader.select("doc_id", "bands"), corpus)
    )

    def verify_candidates(assignments: DataFrame, compare_members: bool) -> DataFrame:
        assigned_docs = skew_aware_join(
            materialize(assignments),
            candidates,
            ["doc_id"],
            spread_by="block",
            how="inner",
        )
        edges = map_partitions(
            assigned_docs.repartition("block").sortWithinPartitions("block", "visits"),
            lambda batches: _find_edges(
                batches, shingle_words, threshold, compare_members
            ),
            "node BIGINT, root BIGINT",
        )
        return find_component_roots(edges, "node", "root")

    members, probes = _assign_blocks(docs_with_leader, block_shingles)
    initial_roots = verify_candidates(
        _union_assignments(members, probes).selectExpr("*", "doc_id AS component"),
        compare_members=True,
    )
    merged_roots = verify_candidates(
        _assign_unresolved_candidates(bucket_entries, members, initial_roots),
        compare_members=False,
    )
    remapped = skew_aware_join(
        initial_roots,
        merged_roots.selectExpr("node AS root", "root AS new_root"),
        ["root"],
        spread_by="node",
    )
    return materialize(
        remapped.selectExpr("node", "coalesce(new_root, root) AS root").union(
            merged_roots
        )
    )


def _assign_blocks(
    docs_with_leader: DataFrame, block_shingles: int
) -> tuple[DataFrame, DataFrame]:
    """Return (``doc_id``, ``block``) assignments for members and for probes (leaders and sampled representatives)."""
    weight_expr = f"sum(n_shingles + {_DOCUMENT_WEIGHT})"
    n_blocks = (
        4 * (docs_with_leader.selectExpr(weight_expr).first()[0] or 0) // block_shingles
        + 1
    )

    def build_block_expr(split_expr: str) -> str:
        return f"pmod(hash(leader) + {split_expr}, {n_blocks}) AS block"

    groups = with_group_aggregates(
        docs_with_leader,
        ["leader"],
        "doc_id",
        pieces=f"ceil({weight_expr} / {block_shingles:d})",
    )
    salted = materialize(
        groups.selectExpr("doc_id", "leader", "pmod(xxhash64(doc_id), pieces) AS piece")
    )
    representatives = salted.filter(
        f"piece > 0 AND pmod(hash(doc_id), {_REPRESENTATIVE_INTERVAL}) = 0"
    )
    leaders = salted.selectExpr(
        "leader AS doc_id", build_block_expr("piece")
    ).distinct()
    return salted.selectExpr("doc_id", build_block_expr("piece")), leaders.union(
        representatives.selectExpr("doc_id", build_block_expr("piece DIV 2"))
    )


def _assign_unresolved_candidates(
    bucket_entries: DataFrame, members: DataFrame, roots: DataFrame
) -> DataFrame:
    """Return assignments that co-locate all document pairs sharing a bucket but neither a component nor a block."""
    labeled = members.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    labeled = labeled.selectExpr(
        "doc_id", "block", "coalesce(root, doc_id) AS component"
    )
    labeled = materialize(with_group_aggregates(labeled, ["component"], "doc_id"))
    ranked = bucket_entries.select("doc_id", "bucket").join(labeled, "doc_id")
    ranked = materialize(
        ranked.selectExpr(
            "doc_id", "bucket", "block", "struct(group_size, component) AS rank"
        )
    )
    unresolved = materialize(
        with_group_aggregates(
            ranked,
            ["bucket"],
            "doc_id",
            "lowest < top",
            top="max(rank)",
            lowest="min(rank)",
        )
    )

    target_blocks = unresolved.groupBy("bucket", *aliased_columns(host="block")).agg(
        *aliased_columns(host_rank="max(rank)")
    )
    probes = skew_aware_join(
        unresolved.filter("rank < top"),
        materialize_unless_small(target_blocks),
        ["bucket"],
        spread_by="doc_id",
        how="inner",
    )
    probes = probes.filter("rank < host_rank AND block != host").selectExpr(
        "doc_id", "host AS block", "rank.component"
    )
    target_members = unresolved.filter("rank > lowest").selectExpr(
        "doc_id", "block", "rank.component"
    )
    return _union_assignments(target_members, probes).distinct()


def _union_assignments(members: DataFrame, probes: DataFrame) -> DataFrame:
    return members.selectExpr("*", "false AS visits").unionByName(
        probes.selectExpr("*", "true AS visits")
    )


def _shingle_sets(
    chunk: pa.RecordBatch, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    return distinct_per_group(
        *TokenizedTexts(pc.ascii_lower(chunk["text"])).shingles(shingle_words)
    )


def _compute_signatures(
    chunk: pa.RecordBatch, shingle_words: int, bands: int, band_slots: int
) -> Columns:
    shingles, bounds = _shingle_sets(chunk, shingle_words)
    content_hashes = np.diff(
        np.cumulative_sum(shingles, include_initial=True)[bounds]
    ).view(np.int64)
    band_keys = compute_band_keys(
        compute_signatures(shingles, bounds, bands * band_slots), bands
    )
    return (
        chunk["doc_id"],
        np.diff(bounds),
        content_hashes,
        matrix_to_list_array(band_keys),
    )


def _find_edges(
    batches: Batches, shingle_words: int, threshold: Fraction, compare_members: bool
) -> Iterator[Columns]:
    """Yield the component edges found in each block. Rows must be sorted by block, with members before probes."""

    def iter_assignments() -> Iterator[tuple[int, bool, Candidate]]:
        for chunk in iter_chunks(batches):
            shingles, bounds = _shingle_sets(chunk, shingle_words)
            bands = flatten_list_array(chunk["bands"])[0].reshape(len(chunk), -1).copy()
            documents = map(
                Candidate,
                chunk["component"].to_pylist(),
                bands,
                np.split(shingles, bounds[1:-1]),
            )
            yield from zip(
                chunk["block"].to_pylist(), chunk["visits"].to_pylist(), documents
            )

    for _, block_rows in groupby(iter_assignments(), key=lambda row: row[0]):
        block = None
        for is_probe, rows in groupby(block_rows, key=lambda row: row[1]):
            documents = (document for _, _, document in rows)
            if not is_probe:
                members = list(documents)
                block = ComparisonBlock(members, threshold)
                block.meet(members if compare_members else [])
            elif block:
                block.meet(documents)
        if block and block.parents:
            yield tuple(zip(*block.links()))
