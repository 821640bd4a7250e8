"""A hashed maximum-entropy next-token model with a class-factored softmax (Mikolov et al., 2011).

    P(token | history) = P(class | history) * P(slot | class, history) * P(token | slot)

The most frequent tokens have dedicated slots; all others are hashed into shared slots. Both softmaxes start from the
unigram distribution and add one weight row per history feature. Features are hashed to the rows of a single table, so
the model size is fixed regardless of vocabulary size.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd

from pricetide.llm.words import GOLDEN_GAMMA, group_indices, mix64

# There are WIDTH classes of WIDTH slots each.
WIDTH = 32
SHARED_SLOTS = 256
OWN_SLOTS = WIDTH**2 - SHARED_SLOTS
# Each feature lists its context tokens as offsets back from the target token: a bigram, a trigram and a skip-gram.
FEATURES = ((1,), (1, 2), (2,))

_TOKEN_BATCH_SIZE = 4096
_BOS_TOKEN = np.uint64(1)


@dataclass(frozen=True)
class MaxEnt:
    """A maximum-entropy language model over hashed features.

    ``frequent`` lists the tokens with a dedicated slot, and ``prior`` is each slot's unigram probability, by class.
    Methods take a flat array of token hashes and ``bounds``, the offsets at which texts start and end.
    """

    frequent: pd.Index
    prior: np.ndarray
    weights: np.ndarray
    features: Sequence[Sequence[int]] = FEATURES

    def log10_gains(self, tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the log10 ratio of each token's probability given its history to its unigram probability."""
        gains = np.zeros(len(tokens))
        for batch, rows, prior, target in self._softmaxes(tokens, bounds):
            boosts = self._boosts(rows)
            gains[batch] += np.log10(
                boosts.ravel()[target] / np.einsum("ij,ij->i", boosts, prior)
            )
        return gains

    def learn(
        self,
        tokens: np.ndarray,
        bounds: np.ndarray,
        update_counts: np.ndarray,
        learning_rate: float,
    ) -> None:
        """Run SGD on ``weights`` in place and increment ``update_counts``, which decays each row's learning rate."""
        # Viewing pairs of weights as complex numbers halves the work of the scatter-add.
        weight_pairs = self.weights.view(np.complex64).ravel()
        pair_offsets = np.arange(WIDTH // 2)
        for _, rows, prior, target in self._softmaxes(tokens, bounds):
            gradient = self._boosts(rows) * prior
            gradient /= -np.einsum("ij->i", gradient)[:, None]
            gradient.ravel()[target] += 1
            prev_counts = update_counts[rows]
            np.add.at(update_counts, rows.ravel(), 1)
            # A row shared by many tokens in the batch gets roughly the mean of their updates rather than the sum.
            rates = 1 / (
                np.sqrt(1 + prev_counts / 50) / learning_rate
                + (update_counts[rows] - prev_counts) / 2
            )
            for row, rate in zip(rows, rates.astype(np.float32)):
                updates = (gradient * rate[:, None]).view(np.complex64)
                np.add.at(
                    weight_pairs,
                    (row[:, None] * (WIDTH // 2) + pair_offsets).ravel(),
                    updates.ravel(),
                )

    def _boosts(self, rows: np.ndarray) -> np.ndarray:
        logits = self.weights.take(rows[0], axis=0)
        for row in rows[1:]:
            logits += self.weights.take(row, axis=0)
        return np.exp(np.clip(logits, -30, 30, out=logits), out=logits)

    def _softmaxes(self, tokens: np.ndarray, bounds: np.ndarray) -> Iterator[tuple]:
        """Yield the slice, weight rows, prior and flat target indices for each batch's class and slot softmaxes."""
        dedicated_slots = self.frequent.get_indexer(tokens)
        classes, slots = np.divmod(
            np.where(
                dedicated_slots >= 0,
                dedicated_slots,
                OWN_SLOTS + (tokens & (SHARED_SLOTS - 1)),
            ),
            WIDTH,
        )
        class_prior = self.prior.sum(axis=1)
        slot_prior = (
            self.prior / np.maximum(class_prior, np.finfo(np.float32).tiny)[:, None]
        )
        feature_rows = self._histories(tokens.view(np.uint64), bounds)
        for start in range(0, len(tokens), _TOKEN_BATCH_SIZE):
            batch = slice(start, start + _TOKEN_BATCH_SIZE)
            batch_classes = classes[batch]
            rows = feature_rows[:, batch]
            offsets = np.arange(len(batch_classes)) * WIDTH
            yield batch, rows, np.broadcast_to(
                class_prior, (len(batch_classes), WIDTH)
            ), offsets + batch_classes
            yield batch, rows + 1 + batch_classes, slot_prior.take(
                batch_classes, axis=0
            ), offsets + slots[batch]

    def _histories(self, tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Hash each feature of each token to its class-weight row. The next ``WIDTH`` rows hold the slot weights."""
        positions = group_indices(np.diff(bounds))[1]
        hashes = np.empty((len(self.features), len(tokens)), np.uint64)
        for feature_idx, offsets in enumerate(self.features):
            hashes[feature_idx] = feature_idx + 1
            for offset in offsets:
                context_tokens = np.where(
                    positions >= offset, np.roll(tokens, offset), _BOS_TOKEN
                )
                hashes[feature_idx] = mix64(
                    hashes[feature_idx] * GOLDEN_GAMMA + context_tokens
                )
        shift = np.uint64(32)
        return (
            ((hashes >> shift) * np.uint64(len(self.weights) - WIDTH)) >> shift
        ).view(np.int64)
