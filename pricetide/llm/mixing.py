"""Resample a corpus to target domain weights when domain membership is probabilistic.

Each document gets a sampling rate: its expected number of copies in the mixture. A domain's expected token count is the
sum of rate * tokens * posterior. The rates are fitted by projected gradient descent with momentum to minimize the
squared distance between these counts and their targets.

Each step updates a rate by the dot product of the document's posterior and one short vector. Tasks can therefore replay
the steps instead of storing rates, each step is one scan of a narrow table, and only per-domain sums are collected.
"""

import logging
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, element_at, expr, floor, lit

from pricetide.llm.batches import (
    Batches,
    Columns,
    flatten_list_array,
    map_partitions,
    text_score_column,
)
from pricetide.llm.corpus import deduplicate_by_id
from pricetide.llm.domains import DomainModel, predict_domain_posteriors
from pricetide.sources.scratch import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class _DescentPath:
    """Replayable (momentum, direction) ``steps`` from the initial rate ``start``, clipped to ``[0, ceiling]``."""

    start: float
    ceiling: float
    steps: tuple[tuple[float, np.ndarray], ...] = ()

    def rates(self, n_tokens: np.ndarray, posteriors: np.ndarray) -> np.ndarray:
        prev_rates = rates = np.full(len(posteriors), min(self.start, self.ceiling))
        for momentum, direction in self.steps:
            unclipped = rates + momentum * (rates - prev_rates) - posteriors @ direction
            prev_rates = rates
            rates = np.clip(unclipped, 0, self.ceiling)
        return np.where(n_tokens > 0, rates, 0)


def compute_mixing_rates(
    docs: DataFrame,
    model: DomainModel,
    weights: Mapping[str, float],
    total_tokens: int | None = None,
    max_rate: float = 8.0,
    tolerance: float = 1e-3,
    max_steps: int = 50,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``posterior``, the most likely ``domain``, ``rate`` and ``copies`` per document.

    The mixture targets ``total_tokens`` (default: the corpus token count), split across the model's domains in
    proportion to ``weights``. The fit converges when no domain is off by more than ``tolerance`` times the total. If
    the targets cannot be met with rates up to ``max_rate``, the best fit is used and a warning is logged. ``copies`` is
    the rate after unbiased stochastic rounding, based on a hash of the id and ``seed``.

    Null and empty texts have no tokens and get rate 0. Identical texts get the same rate, and ties between domains go
    to the first. Rows with a null id are dropped, duplicate ids count once, other columns are ignored, and empty input
    returns an empty result.
    """
    proportions = _normalize_weights(model, weights)
    posteriors_df = materialize(predict_domain_posteriors(docs, model))
    descent = _fit(
        posteriors_df, proportions, total_tokens, max_rate, tolerance, max_steps
    )

    def with_rates(batches: Batches) -> Iterator[Columns]:
        for batch in filter(len, batches):
            yield *batch.columns, descent.rates(*_batch_to_arrays(batch))

    rates_df = map_partitions(
        posteriors_df,
        with_rates,
        "doc_id BIGINT, n_tokens BIGINT, posterior ARRAY<DOUBLE>, rate DOUBLE",
    )
    top_domain = element_at(
        lit(list(model.domains)),
        expr("INT(array_position(posterior, array_max(posterior)))"),
    )
    copies = _sample_copy_count(col("rate"), seed)
    return rates_df.select(
        "doc_id", "n_tokens", "posterior", top_domain.alias("domain"), "rate", copies
    )


def build_mixture(
    docs: DataFrame,
    model: DomainModel,
    weights: Mapping[str, float],
    total_tokens: int | None = None,
    max_rate: float = 8.0,
    tolerance: float = 1e-3,
    max_steps: int = 50,
    seed: int = 0,
) -> DataFrame:
    """Return the same rows as ``compute_mixing_rates`` followed by ``resample``, without shuffling text.

    Once fitted, a rate depends only on the text, so it is recomputed in the task that replicates the document. This
    costs a second classification pass but avoids joining the full corpus with its rates.
    """
    proportions = _normalize_weights(model, weights)
    descent = _fit(
        materialize(predict_domain_posteriors(docs, model)),
        proportions,
        total_tokens,
        max_rate,
        tolerance,
        max_steps,
    )
    rate = text_score_column(
        docs.sparkSession, lambda documents: descent.rates(*model.classify(documents))
    )
    rows_with_copies = deduplicate_by_id(docs).select(
        expr("struct(*) AS row"), _sample_copy_count(rate, seed)
    )
    return rows_with_copies.selectExpr("inline(array_repeat(row, copies))")


def resample(docs: DataFrame, rates: DataFrame) -> DataFrame:
    """Repeat each document by its ``copies`` value in ``rates``, preserving all columns."""
    rows = deduplicate_by_id(docs).selectExpr("doc_id", "struct(*) AS row")
    rows_with_copies = rows.join(
        rates.select("doc_id", "copies").filter("copies > 0"), "doc_id"
    )
    return rows_with_copies.selectExpr("inline(array_repeat(row, copies))")


def _normalize_weights(model: DomainModel, weights: Mapping[str, float]) -> np.ndarray:
    raw_weights = np.array([weights.get(domain, 0) for domain in model.domains], float)
    if (
        weights.keys() - set(model.domains)
        or (raw_weights < 0).any()
        or not raw_weights.sum() > 0
    ):
        raise ValueError(
            f"weights must be non-negative, not all zero, and for the domains {list(model.domains)}"
        )
    return raw_weights / raw_weights.sum()


def _sample_copy_count(rate: Column, seed: int) -> Column:
    uniform_sample = expr(
        f"pmod(xxhash64(BIGINT(doc_id), 'copies', {seed:d}), {2**30}) / {2**30}"
    )
    return floor(rate + uniform_sample).cast("int").alias("copies")


def _fit(
    posteriors_df: DataFrame,
    proportions: np.ndarray,
    total_tokens: int | None,
    max_rate: float,
    tolerance: float,
    max_steps: int,
) -> _DescentPath:
    overlap = _sum_statistic(
        posteriors_df,
        lambda n_tokens, posteriors: (posteriors.T * n_tokens) @ posteriors,
        len(proportions) ** 2,
    )
    corpus_tokens = overlap.sum()
    targets = proportions * (corpus_tokens if total_tokens is None else total_tokens)
    # Preconditioning with the inverse domain overlap makes a step size of 1 exact until a rate hits a bound.
    preconditioner = np.linalg.pinv(
        overlap.reshape(len(proportions), -1), rcond=1e-9, hermitian=True
    )

    descent = _DescentPath(targets.sum() / max(corpus_tokens, 1), max_rate)
    best_descent = descent
    best_loss = np.inf
    prev_loss = np.inf
    momentum_step = 0
    for _ in range(max_steps + 1):
        residual = _expected_tokens(posteriors_df, descent, len(proportions)) - targets
        if np.abs(residual).max() <= tolerance * targets.sum():
            return descent
        loss = residual @ preconditioner @ residual
        if loss < best_loss:
            best_descent, best_loss = descent, loss
        if abs(prev_loss - loss) <= 1e-4 * loss:
            break
        momentum_step = momentum_step + 1 if loss < prev_loss else 1
        descent = replace(
            descent,
            steps=(
                *descent.steps,
                ((momentum_step - 1) / (momentum_step + 2), preconditioner @ residual),
            ),
        )
        prev_loss = loss
    log.warning(
        "the target weights were not met: the domains are off by about %s tokens",
        residual.round(),
    )
    return best_descent


def _expected_tokens(
    posteriors_df: DataFrame, descent: _DescentPath, n_domains: int
) -> np.ndarray:
    return _sum_statistic(
        posteriors_df,
        lambda n_tokens, posteriors: (descent.rates(n_tokens, posteriors) * n_tokens)
        @ posteriors,
        n_domains,
    )


def _sum_statistic(
    posteriors_df: DataFrame,
    statistic: Callable[[np.ndarray, np.ndarray], np.ndarray],
    size: int,
) -> np.ndarray:
    """Sum ``statistic(n_tokens, posteriors)`` over all batches into a flat array of length ``size``."""

    def sum_partition(batches: Batches) -> Iterator[Columns]:
        partial_sums = (
            statistic(*_batch_to_arrays(batch)).ravel()
            for batch in filter(len, batches)
        )
        yield np.arange(size), sum(partial_sums, np.zeros(size))

    sums = (
        map_partitions(posteriors_df, sum_partition, "cell INT, value DOUBLE")
        .groupBy("cell")
        .sum("value")
        .toArrow()
    )
    return np.bincount(sums[0].to_numpy(), sums[1].to_numpy(), size).astype(float)


def _batch_to_arrays(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return batch["n_tokens"].to_numpy(), flatten_list_array(batch["posterior"])[
        0
    ].reshape(len(batch), -1)
