"""Toxicity scoring with a classifier chain trained on labelled documents.

Features are binary indicators for words, stems and punctuation sequences, so an insult has the same weight regardless
of document length.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import log
from string import punctuation

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pricetide.functions import aliased_columns
from pricetide.llm.batches import (
    Batches,
    Columns,
    flatten_list_array,
    to_list_array,
    map_chunks,
    map_partitions,
    matrix_to_list_array,
    text_score_column,
)
from pricetide.llm.classifier_chain import (
    CategoryClassifier,
    SparseBinaryMatrix,
    fit_chain,
    predict_chain,
)
from pricetide.llm.corpus import sample_labelled_documents, deduplicate_by_id, texts
from pricetide.llm.words import (
    NOT_ALPHANUMERIC,
    TokenizedTexts,
    distinct_per_group,
    group_indices,
)
from pricetide.sources.scratch import materialize

_NOT_PUNCTUATION = bytes(code for code in range(256) if chr(code) not in punctuation)
_STEM_BYTES = 8
_NEAR_DEDUP_SHINGLE_WORDS = 5


@dataclass(frozen=True)
class ToxicityModel:
    """A chain with one classifier for each of the ``categories``, over the hashed features in ``vocabulary``."""

    categories: Sequence[str]
    vocabulary: pd.Index
    links: Sequence[CategoryClassifier]

    def probabilities(self, documents: pa.Array) -> np.ndarray:
        """Return a probability matrix with one row per document and one column per category."""
        rows, features = _extract_features(
            TokenizedTexts(pc.utf8_lower(documents), NOT_ALPHANUMERIC), documents
        )
        columns = self.vocabulary.get_indexer(features)
        num_features = len(self.vocabulary)
        rows, columns = np.divmod(
            np.unique((rows * num_features + columns)[columns >= 0]),
            max(num_features, 1),
        )
        return predict_chain(
            self.links, SparseBinaryMatrix(rows, columns, len(documents), num_features)
        )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    reject_on: Sequence[str] | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Return ``doc_id``, ``rejected`` and a probability ``p_<category>`` for each category, without a shuffle.

    A document is rejected if any category in ``reject_on`` (default: all categories) reaches ``threshold``.

    Null and empty texts are scored as having no features, and long texts are not truncated. Rows with a null id are
    dropped, ids are deduplicated, other columns are ignored, and empty input produces an empty result.
    """

    def score_chunk(chunk: pa.RecordBatch) -> Columns:
        return chunk["doc_id"], matrix_to_list_array(model.probabilities(chunk["text"]))

    probability_exprs = {
        category: f"chain[{index}]" for index, category in enumerate(model.categories)
    }
    is_rejected = " OR ".join(
        f"{probability_exprs[category]} >= {threshold}D"
        for category in reject_on or model.categories
    )
    scored = map_chunks(texts(docs), score_chunk, "doc_id BIGINT, chain ARRAY<DOUBLE>")
    return scored.select(
        "doc_id",
        *aliased_columns(
            rejected=is_rejected,
            **{f"p_{name}": p for name, p in probability_exprs.items()},
        ),
    )


def filter_non_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    reject_on: Sequence[str] | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Return the documents that ``score_toxicity`` does not reject, preserving all columns and null values.

    Each document is scored in the task that reads it, so no join or shuffle is needed, however many are rejected.
    """
    category_indices = [
        model.categories.index(category) for category in reject_on or model.categories
    ]
    max_probability = text_score_column(
        docs.sparkSession,
        lambda documents: model.probabilities(documents)[:, category_indices].max(
            axis=1
        ),
    )
    return deduplicate_by_id(docs).where(max_probability < threshold)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_labelled: int = 20_000,
    features_per_category: int = 1024,
    folds: int = 4,
    penalty: float = 1.0,
) -> ToxicityModel:
    """Train a classifier chain over ``categories``, in the given order, using the matching columns of ``labels``.

    At most ``max_labelled`` documents are used. Spark removes near-duplicates and selects the most informative features
    for each category. The reduced table is then collected to the driver to fit the chain.

    Labels are 0, 1, or null for unknown. If a document has multiple labels, the maximum is used. A category without
    positive examples is predicted as negative.
    """
    targets = [f"label_{index}" for index in range(len(categories))]
    label_aggs = aliased_columns(
        **{
            target: f"max(DOUBLE(BOOLEAN(`{name}`)))"
            for target, name in zip(targets, categories)
        }
    )
    sample = sample_labelled_documents(
        texts(docs), labels.groupBy("doc_id").agg(*label_aggs), max_labelled
    )
    examples = materialize(_drop_near_duplicates(sample, targets))
    vocabulary = _select_features(examples, targets, features_per_category)

    def encode_features(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            features, bounds = flatten_list_array(batch["features"])
            columns = vocabulary.get_indexer(features)
            known_indices = np.flatnonzero(columns >= 0)
            yield batch["family"], to_list_array(
                columns[known_indices], np.searchsorted(known_indices, bounds)
            ), *batch.select(targets).columns

    schema = f"family BIGINT, columns ARRAY<INT>, {', '.join(f'{target} DOUBLE' for target in targets)}"
    table = (
        map_partitions(examples, encode_features, schema).toArrow().sort_by("family")
    )
    columns, bounds = flatten_list_array(table["columns"].combine_chunks())
    feature_matrix = SparseBinaryMatrix(
        group_indices(np.diff(bounds))[0], columns, len(table), len(vocabulary)
    )
    label_matrix = np.column_stack([table[target].to_numpy() for target in targets])
    classifiers = fit_chain(
        feature_matrix, label_matrix, np.arange(len(table)) % folds, penalty
    )
    return ToxicityModel(list(categories), vocabulary, classifiers)


def _extract_features(
    words: TokenizedTexts, documents: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and feature hash of every word, stem and punctuation sequence."""
    punctuation_tokens = TokenizedTexts(documents, _NOT_PUNCTUATION)
    rows = [
        np.repeat(np.arange(len(documents)), tokens.counts)
        for tokens in (words, words, punctuation_tokens)
    ]
    hashes = [words.hashes, words.stem_hashes(_STEM_BYTES), punctuation_tokens.hashes]
    return np.concatenate(rows), np.concatenate(hashes).view(np.int64)


def _drop_near_duplicates(sample: DataFrame, targets: list[str]) -> DataFrame:
    """Deduplicate examples by their labels and minimum shingle hash, which near-duplicates usually share.

    Near-duplicates would otherwise bias the weights of their neutral words and leak across folds.
    """

    def featurize_chunk(chunk: pa.RecordBatch) -> Columns:
        words = TokenizedTexts(pc.utf8_lower(chunk["text"]), NOT_ALPHANUMERIC)
        shingles, bounds = words.shingles(_NEAR_DEDUP_SHINGLE_WORDS)
        min_hashes = np.full(len(chunk), np.iinfo(np.int64).max)
        np.minimum.at(
            min_hashes, group_indices(np.diff(bounds))[0], shingles.view(np.int64)
        )
        rows, features = _extract_features(words, chunk["text"])
        order = np.argsort(rows, kind="stable")
        distinct_features = distinct_per_group(
            features[order], np.searchsorted(rows[order], np.arange(len(chunk) + 1))
        )
        return (
            chunk["doc_id"],
            min_hashes,
            to_list_array(*distinct_features),
            *chunk.select(targets).columns,
        )

    label_schema = ", ".join(f"{target} DOUBLE" for target in targets)
    featurized = map_chunks(
        sample,
        featurize_chunk,
        f"doc_id BIGINT, smallest BIGINT, features ARRAY<BIGINT>, {label_schema}",
    )
    first_doc_aggs = aliased_columns(
        family="min(doc_id)", features="min_by(features, doc_id)"
    )
    return featurized.groupBy("smallest", *targets).agg(*first_doc_aggs)


def _select_features(
    examples: DataFrame, targets: list[str], features_per_category: int
) -> pd.Index:
    """Select the features most positively associated with each category, above a multiple-testing threshold."""
    count_aggs = aliased_columns(
        **{
            f"{target}_is_{label}": f"count_if({target} = {label})"
            for target in targets
            for label in (0, 1)
        }
    )
    totals = examples.agg(*count_aggs).first()
    counts = (
        examples.selectExpr("explode(features) AS feature", *targets)
        .groupBy("feature")
        .agg(*count_aggs)
    )
    counts = materialize(
        counts.where(" OR ".join(f"{target}_is_1 > 1" for target in targets))
    )
    llr_threshold = log(1 + counts.count())

    selected = []
    for target in targets:
        pos_col, neg_col = f"{target}_is_1", f"{target}_is_0"
        base_rate = (totals[pos_col] + 0.5) / (totals[pos_col] + totals[neg_col] + 1)
        # Log-likelihood ratio (LLR) of the feature's positive rate against the category's base rate.
        llr = " + ".join(
            f"{count_col} * ln(greatest({count_col}, 1) / ({pos_col} + {neg_col}) / {prior}D)"
            for count_col, prior in ((pos_col, base_rate), (neg_col, 1 - base_rate))
        )
        significant = counts.where(
            f"{pos_col} > ({pos_col} + {neg_col}) * {base_rate}D AND {llr} > {llr_threshold}D"
        )
        selected += [
            row["feature"]
            for row in significant.orderBy(expr(llr).desc(), "feature").take(
                features_per_category
            )
        ]
    return pd.Index(selected, dtype=np.int64).unique()
