"""Estimate each document's domain probabilities with multinomial naive Bayes over hashed words."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, lit

from pricetide.functions import aliased_columns
from pricetide.llm.batches import (
    Batches,
    Columns,
    iter_chunks,
    map_chunks,
    map_partitions,
    matrix_to_list_array,
)
from pricetide.llm.corpus import sample_labelled_documents, texts
from pricetide.llm.words import NOT_ALPHANUMERIC, TokenizedTexts

_NUM_BUCKETS = 2**15
# Naive Bayes is overconfident on long texts. Cap the effective word count so mixed-domain texts keep soft posteriors.
_EVIDENCE_WORDS = 6


@dataclass(frozen=True)
class DomainModel:
    """Naive Bayes domain classifier. ``log_likelihood`` has one row per domain and one column per hash bucket."""

    domains: Sequence[str]
    prior: np.ndarray
    log_likelihood: np.ndarray

    def classify(self, documents: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each document's word count and its posterior distribution over the domains."""
        rows, buckets = _hash_words_to_buckets(documents)
        token_counts = np.bincount(rows, minlength=len(documents))
        log_scores = np.column_stack(
            [
                np.bincount(rows, log_probs[buckets], len(token_counts))
                for log_probs in self.log_likelihood
            ]
        )
        log_scores = np.where(
            self.prior > 0,
            log_scores / np.maximum(token_counts / _EVIDENCE_WORDS, 1)[:, None],
            -np.inf,
        )
        unnormalized_probs = self.prior * np.exp(
            log_scores - log_scores.max(axis=1, keepdims=True)
        )
        return token_counts, unnormalized_probs / unnormalized_probs.sum(
            axis=1, keepdims=True
        )


def train_domain_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    domains: Sequence[str],
    max_labelled: int = 20_000,
) -> DomainModel:
    """Train a model of ``domains`` on up to ``max_labelled`` documents from ``labels_df`` (``doc_id``, ``domain``).

    Null and unknown domains are ignored. If a document has several labels, the one listed first in ``domains`` is used.
    A domain without training examples gets zero probability; if there are no examples at all, predictions are uniform.
    """
    domain_index = array_position(lit(list(domains)), col("domain").cast("string")) - 1
    valid_labels_df = labels_df.select("doc_id", domain_index.alias("domain")).filter(
        "domain >= 0"
    )
    sample_df = sample_labelled_documents(
        texts(docs_df),
        valid_labels_df.groupBy("doc_id").agg(*aliased_columns(domain="min(domain)")),
        max_labelled,
    )
    num_cells = len(domains) * _NUM_BUCKETS

    def count_words(batches: Batches) -> Iterator[Columns]:
        counts = np.zeros(num_cells, np.int64)
        for chunk in iter_chunks(batches):
            rows, buckets = _hash_words_to_buckets(chunk["text"])
            np.add.at(
                counts, chunk["domain"].to_numpy()[rows] * _NUM_BUCKETS + buckets, 1
            )
        yield np.flatnonzero(counts), counts[counts > 0]

    cell_totals = (
        map_partitions(sample_df, count_words, "cell INT, words BIGINT")
        .groupBy("cell")
        .sum("words")
        .toArrow()
    )
    counts = np.bincount(
        cell_totals[0].to_numpy(), cell_totals[1].to_numpy(), num_cells
    ).reshape(len(domains), _NUM_BUCKETS)
    domain_totals = counts.sum(axis=1)
    prior = (
        domain_totals / domain_totals.sum()
        if domain_totals.any()
        else np.full(len(domains), 1 / len(domains))
    )
    return DomainModel(
        list(domains),
        prior,
        np.log((counts + 0.1) / (domain_totals[:, None] + 0.1 * _NUM_BUCKETS)),
    )


def predict_domain_posteriors(docs_df: DataFrame, model: DomainModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` (word count) and ``posterior``, the probability of each of the model's domains."""

    def classify_chunk(chunk: pa.RecordBatch) -> Columns:
        token_counts, posteriors = model.classify(chunk["text"])
        return chunk["doc_id"], token_counts, matrix_to_list_array(posteriors)

    return map_chunks(
        texts(docs_df),
        classify_chunk,
        "doc_id BIGINT, n_tokens BIGINT, posterior ARRAY<DOUBLE>",
    )


def _hash_words_to_buckets(documents: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = TokenizedTexts(pc.utf8_lower(documents), NOT_ALPHANUMERIC)
    return np.repeat(np.arange(len(documents)), words.counts), words.hashes.view(
        np.int64
    ) & (_NUM_BUCKETS - 1)
