"""A size-partitioned MinHash index for finding short texts contained in long documents.

A short item and a long document have a tiny Jaccard similarity even if the document contains the whole item. As in LSH
Ensemble (Zhu et al., 2016), items are therefore partitioned by size, and the containment threshold is converted to a
collision probability per partition. Documents are split into windows no larger than a partition's items. If a document
contains a fraction ``t`` of an item's ``q`` shingles, then for each hash function the item's MinHash equals that of
one of the document's ``w``-shingle windows with a probability of at least ``t * q / (q + w - 1)``.
"""

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pricetide.llm.words import (
    NOT_ALPHANUMERIC,
    TokenizedTexts,
    sizes_to_bounds,
    distinct_per_group,
    group_indices,
    mix64,
)

_MAX_WINDOW = 64
_FILTER_BITS = 20


class ContainmentIndex:
    """Finds items whose containment in a text is at least ``threshold``, with a false negative rate of ``miss_rate``."""

    def __init__(
        self,
        items: pa.Array,
        shingle_words: int,
        threshold: float,
        num_hashes: int = 64,
        miss_rate: float = 1e-6,
    ):
        self.shingle_words = shingle_words
        self.threshold = threshold
        self.multipliers = mix64(np.arange(1, num_hashes + 1, dtype=np.uint64)).astype(
            np.uint32
        ) | np.uint32(1)
        self.shingles, self.bounds = distinct_per_group(*self._shingles_of(items))
        sizes = np.diff(self.bounds)
        nonempty_items = np.flatnonzero(sizes)
        shingles_u32 = self.shingles.astype(np.uint32)
        signatures = np.stack(
            [
                np.minimum.reduceat(
                    shingles_u32 * multiplier, self.bounds[nonempty_items]
                )
                for multiplier in self.multipliers
            ]
        )

        widths = np.minimum(
            2 ** np.log2(sizes[nonempty_items]).astype(int), _MAX_WINDOW
        )
        self.partitions = {}
        for width in np.unique(widths).tolist():
            in_partition = widths == width
            min_size = sizes[nonempty_items[in_partition]].min()
            min_matches = _required_hash_matches(
                num_hashes, threshold * min_size / (min_size + width - 1), miss_rate
            )
            self.partitions[width] = _Partition(
                nonempty_items[in_partition], signatures[:, in_partition], min_matches
            )

    def search(self, texts: pa.Array) -> Iterator[tuple[int, int, float]]:
        """Yield each match's text index, item index and exact containment (fraction of the item's shingles found)."""
        shingles, offsets = self._shingles_of(texts)
        candidates = self._candidates(shingles, offsets)
        for text_index in np.unique(candidates[:, 0]).tolist():
            text_shingles = np.unique(
                shingles[offsets[text_index] : offsets[text_index + 1]]
            )
            for item_index in candidates[candidates[:, 0] == text_index, 1].tolist():
                item_shingles = self.shingles[
                    self.bounds[item_index] : self.bounds[item_index + 1]
                ]
                containment = np.count_nonzero(
                    text_shingles.take(
                        np.searchsorted(text_shingles, item_shingles), mode="clip"
                    )
                    == item_shingles
                ) / len(item_shingles)
                if containment >= self.threshold:
                    yield text_index, item_index, containment

    def _candidates(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        # Pad each text to whole columns by repeating its last shingle, so no window spans two texts.
        sizes = np.diff(offsets)
        text_indices, positions = group_indices(-(-sizes // _MAX_WINDOW) * _MAX_WINDOW)
        padded = shingles[
            offsets[text_indices] + np.minimum(positions, sizes[text_indices] - 1)
        ].astype(np.uint32)
        columns = np.ascontiguousarray(padded.reshape(-1, _MAX_WINDOW).T)
        column_to_text = text_indices[::_MAX_WINDOW]

        hits = {width: [] for width in self.partitions}
        for hash_index, multiplier in enumerate(self.multipliers):
            minhashes = columns * multiplier
            for width, partition in self.partitions.items():
                while len(minhashes) > _MAX_WINDOW // width:
                    minhashes = np.minimum(minhashes[0::2], minhashes[1::2])
                hits[width].append(
                    partition.probe(hash_index, minhashes, column_to_text)
                )
        candidate_pairs = [
            partition.elect(np.concatenate(hits[width]))
            for width, partition in self.partitions.items()
        ]
        return np.concatenate([np.empty((0, 2), np.int64), *candidate_pairs])

    def _shingles_of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return TokenizedTexts(pc.utf8_lower(texts), NOT_ALPHANUMERIC).shingles(
            self.shingle_words
        )


class _Partition:
    """An inverted index of similarly sized items, keyed by hash function index and MinHash value."""

    def __init__(self, items: np.ndarray, signatures: np.ndarray, min_matches: int):
        keys = ((np.arange(len(signatures))[:, None] << 32) | signatures).ravel()
        self.keys, counts = np.unique(keys, return_counts=True)
        self.bounds = sizes_to_bounds(counts)
        self.items = np.tile(items, len(signatures))[np.argsort(keys)]
        self.votes_needed = min_matches
        self.may_hold = np.zeros(2**_FILTER_BITS, bool)
        self.may_hold[signatures % 2**_FILTER_BITS] = True

    def probe(
        self, hash_index: int, minhashes: np.ndarray, column_to_text: np.ndarray
    ) -> np.ndarray:
        """Return the text index and key index, packed into one integer, for each window whose MinHash matches a key."""
        windows = np.flatnonzero(
            self.may_hold.take(minhashes & np.uint32(2**_FILTER_BITS - 1))
        )
        keys = np.int64(hash_index << 32) | minhashes.ravel()[windows]
        key_indices = np.searchsorted(self.keys, keys)
        is_match = self.keys.take(key_indices, mode="clip") == keys
        return (
            column_to_text[windows[is_match] % minhashes.shape[1]] << 32
        ) | key_indices[is_match]

    def elect(self, hits: np.ndarray) -> np.ndarray:
        """Return the candidate (text, item) pairs that collide on at least ``votes_needed`` hash functions."""
        text_indices, key_indices = np.divmod(np.unique(hits), 2**32)
        hit_indices, positions = group_indices(
            self.bounds[key_indices + 1] - self.bounds[key_indices]
        )
        pairs, match_counts = np.unique(
            (text_indices[hit_indices] << 32)
            | self.items[self.bounds[key_indices[hit_indices]] + positions],
            return_counts=True,
        )
        return np.column_stack(
            np.divmod(pairs[match_counts >= self.votes_needed], 2**32)
        )


def _required_hash_matches(
    num_hashes: int, collision_prob: float, miss_rate: float
) -> int:
    """Return the highest match count threshold with a false negative rate below ``miss_rate``, but at least 1."""
    binomial_pmf = [
        comb(num_hashes, n)
        * collision_prob**n
        * (1 - collision_prob) ** (num_hashes - n)
        for n in range(num_hashes)
    ]
    return max(int(np.searchsorted(np.cumsum(binomial_pmf), miss_rate)), 1)
