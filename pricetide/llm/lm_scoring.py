"""Train a language model on a full corpus and score documents by log probability and perplexity.

Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end-of-sequence (EOS) token. Tokens are
identified by their 64-bit hashes. Exact counts stay in a DataFrame that grows with the corpus; only the counts of the
most frequent tokens and the fixed-size weight table are sent to tasks.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import accumulate, batched
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from pricetide.functions import aliased_columns
from pricetide.llm.batches import (
    Batches,
    Columns,
    iter_chunks,
    flatten_list_array,
    to_list_array,
    map_chunks,
    map_partitions,
    matrix_to_list_array,
)
from pricetide.llm.corpus import texts
from pricetide.llm.maxent import OWN_SLOTS, SHARED_SLOTS, WIDTH, MaxEnt
from pricetide.llm.words import TokenizedTexts
from pricetide.operators.joins import skew_aware_join
from pricetide.sources.scratch import materialize

# Additive smoothing, applied to every known token and to the single out-of-vocabulary token.
SMOOTHING = 0.1

_EOS_TOKEN = 0
_CHUNKS_PER_COUNT_BATCH = 24
_ROWS_PER_BLOCK = 64


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``counts`` has a ``count`` for each ``token`` seen; ``common`` is its most frequent subset."""

    counts: DataFrame
    common: pd.Series
    tokens: int
    distinct_tokens: int
    context: MaxEnt


def train_language_model(
    docs: DataFrame,
    table_bits: int = 16,
    rounds: int = 2,
    learning_rate: float = 0.2,
    tokens_per_task: int = 8_000_000,
    common_tokens: int = 2**18,
) -> LanguageModel:
    """Count all tokens, then run one epoch of gradient descent using iterative parameter mixing.

    The epoch is split into ``rounds``. In each round, every task trains a local copy of the ``2 ** table_bits`` weight
    rows on about ``tokens_per_task`` tokens, and Spark averages the copies. ``common_tokens`` limits how many counts
    are sent to tasks; it does not affect scores.

    Null and empty texts contribute only an EOS token. With an empty corpus, every token has probability 1.
    """
    corpus = texts(docs)
    counts = map_partitions(corpus, _count_tokens, "token BIGINT, count BIGINT")
    counts = materialize(
        counts.groupBy("token").agg(*aliased_columns(count="sum(count)"))
    )
    top_counts = _get_top_tokens(counts, max(common_tokens, OWN_SLOTS))

    slot_counts = counts.groupBy(*aliased_columns(slot=f"pmod(token, {SHARED_SLOTS})"))
    slot_counts = slot_counts.agg(
        *aliased_columns(tokens="sum(count)", distinct="count(*)")
    ).collect()
    n_tokens = sum(row["tokens"] for row in slot_counts)
    vocab_size = sum(row["distinct"] for row in slot_counts)
    frequent = top_counts.iloc[:OWN_SLOTS]
    maxent = MaxEnt(
        frequent.index,
        _slot_prior(frequent, slot_counts),
        np.zeros((2**table_bits, WIDTH), np.float32),
    )

    n_cores = corpus.sparkSession.sparkContext.defaultParallelism
    n_tasks = n_cores * max(ceil(n_tokens / rounds / tokens_per_task / n_cores), 1)
    update_counts = np.zeros(2**table_bits, np.int64)
    for round_idx in range(rounds):
        shard = corpus.where(
            f"pmod(xxhash64(doc_id), {rounds:d}) = {round_idx}"
        ).coalesce(n_tasks)
        maxent, update_counts = _mix_parameters(
            shard, maxent, update_counts, learning_rate
        )
    return LanguageModel(
        counts, top_counts.iloc[:common_tokens], n_tokens, vocab_size, maxent
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity`` for every document.

    ``score`` is the log10 probability of the text under the full model, and ``base_score`` under the smoothed unigram
    distribution alone. Common tokens are looked up locally in each task; only rare tokens are joined with the counts.

    Null and empty texts contain only an EOS token. Identical texts get the same score. Rows with a null id are dropped,
    duplicate ids count once, other columns are ignored, and empty input returns an empty result.
    """
    maxent = model.context
    common_vocab = model.common.index
    # Rare tokens are scored as unknown until the join below. Their index, -1, selects the last element.
    log_counts = np.log10(np.append(model.common.to_numpy(), 0) + SMOOTHING)

    def score_chunk(chunk: pa.RecordBatch) -> Columns:
        tokens, bounds = _tokenize(chunk)
        vocab_idx = common_vocab.get_indexer(tokens)
        rare_idx = np.flatnonzero(vocab_idx < 0)
        sums = np.add.reduceat(
            [log_counts[vocab_idx], maxent.log10_gains(tokens, bounds)],
            bounds[:-1],
            axis=1,
        )
        return (
            chunk["doc_id"],
            np.diff(bounds),
            *sums,
            to_list_array(tokens[rare_idx], np.searchsorted(rare_idx, bounds)),
        )

    schema = "doc_id BIGINT, n_tokens BIGINT, log_counts DOUBLE, gain DOUBLE, rare ARRAY<BIGINT>"
    scored = materialize(
        map_chunks(texts(docs), score_chunk, schema).selectExpr(
            "*", "size(rare) AS n_rare"
        )
    )
    rare_matches = skew_aware_join(
        scored.selectExpr("doc_id", "explode(rare) AS token"),
        model.counts,
        ["token"],
        "doc_id",
        "inner",
    )
    rare_matches = rare_matches.groupBy("doc_id").agg(
        *aliased_columns(
            n_found="count(*)", correction=f"sum(log10(1 + count / {SMOOTHING}D))"
        )
    )

    log_total = np.log10(model.tokens + SMOOTHING * (model.distinct_tokens + 1))
    return scored.join(rare_matches, "doc_id", "left").selectExpr(
        "doc_id",
        "n_tokens",
        "n_tokens - n_rare + coalesce(n_found, 0) AS n_known",
        f"log_counts + coalesce(correction, 0) - n_tokens * {log_total}D AS base_score",
        "base_score + gain AS score",
        "pow(10, -score / n_tokens) AS perplexity",
    )


def _tokenize(chunk: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    words = TokenizedTexts(pc.ascii_lower(chunk["text"]))
    return np.insert(
        words.hashes.view(np.int64), words.bounds[1:], _EOS_TOKEN
    ), words.bounds + np.arange(len(chunk) + 1)


def _count_tokens(batches: Batches) -> Iterator[Columns]:
    for token_arrays in batched(
        (_tokenize(chunk)[0] for chunk in iter_chunks(batches)), _CHUNKS_PER_COUNT_BATCH
    ):
        yield np.unique(np.concatenate(token_arrays), return_counts=True)


def _get_top_tokens(counts: DataFrame, limit: int) -> pd.Series:
    """Return the top ``limit`` token counts, prefiltering with a small histogram so that only candidates are sorted."""
    count_bin = expr("INT(8 * log2(count))")
    histogram = sorted(counts.groupBy(count_bin).count().collect(), reverse=True)
    cumulative_sizes = accumulate(size for _, size in histogram)
    min_bin = next(
        (
            bin_id
            for (bin_id, _), total in zip(histogram, cumulative_sizes)
            if total >= limit
        ),
        0,
    )
    top_counts = (
        counts.where(count_bin >= min_bin)
        .orderBy(desc("count"), "token")
        .limit(limit)
        .toArrow()
    )
    return pd.Series(top_counts["count"].to_numpy(), top_counts["token"].to_numpy())


def _slot_prior(frequent: pd.Series, slot_counts: list) -> np.ndarray:
    """Return the unigram probability of each slot, spreading the unknown-token mass over the shared slots."""
    mass = np.zeros(WIDTH**2)
    mass[OWN_SLOTS:] = SMOOTHING / SHARED_SLOTS
    for slot, n_tokens, n_distinct in slot_counts:
        mass[OWN_SLOTS + slot] += n_tokens + SMOOTHING * n_distinct
    mass[: len(frequent)] = frequent.to_numpy() + SMOOTHING
    np.subtract.at(
        mass,
        OWN_SLOTS + frequent.index.to_numpy() % SHARED_SLOTS,
        frequent.to_numpy() + SMOOTHING,
    )
    return (mass / mass.sum()).reshape(WIDTH, WIDTH).astype(np.float32)


def _mix_parameters(
    shard: DataFrame, model: MaxEnt, update_counts: np.ndarray, learning_rate: float
) -> tuple[MaxEnt, np.ndarray]:
    """Run one training round and average each weight row across tasks, weighted by each task's update count."""

    def train_partition(batches: Batches) -> Iterator[Columns]:
        local_model = replace(model, weights=model.weights.copy())
        local_counts = update_counts.copy()
        for chunk in iter_chunks(batches):
            local_model.learn(*_tokenize(chunk), local_counts, learning_rate)
        n_updates = (local_counts - update_counts).astype(np.float32)[:, None]
        blocks = np.hstack(
            [(local_model.weights - model.weights) * n_updates, n_updates]
        ).reshape(-1, _ROWS_PER_BLOCK * (WIDTH + 1))
        updated_ids = np.flatnonzero(blocks.any(axis=1))
        yield updated_ids, matrix_to_list_array(blocks[updated_ids])

    schema = "block INT, changes ARRAY<FLOAT>"
    block_sums = map_partitions(
        map_partitions(shard, train_partition, schema).repartition("block"),
        _sum_blocks,
        schema,
    ).toArrow()
    totals = np.zeros(
        (len(update_counts) // _ROWS_PER_BLOCK, _ROWS_PER_BLOCK, WIDTH + 1), np.float32
    )
    totals[block_sums["block"].to_numpy()] = flatten_list_array(
        block_sums["changes"].combine_chunks()
    )[0].reshape(-1, *totals.shape[1:])
    deltas, n_updates = np.hsplit(totals.reshape(len(update_counts), -1), [WIDTH])
    return replace(
        model, weights=model.weights + deltas / np.maximum(n_updates, 1)
    ), update_counts + n_updates[:, 0].astype(np.int64)


def _sum_blocks(batches: Batches) -> Iterator[Columns]:
    sums: dict[int, np.ndarray] = {}
    for batch in filter(len, batches):
        for block, deltas in zip(
            batch["block"].to_pylist(),
            flatten_list_array(batch["changes"])[0].reshape(len(batch), -1),
        ):
            sums[block] = sums.get(block, 0) + deltas.astype(np.float64)
    if sums:
        yield list(sums), matrix_to_list_array(
            np.stack(list(sums.values())).astype(np.float32)
        )
