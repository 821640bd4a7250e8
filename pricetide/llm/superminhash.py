"""SuperMinHash signatures (Ertl, 2017), vectorized over many sets.

Each element generates its own permutation of the signature slots, with a candidate value between ``j`` and ``j + 1``
for the slot of rank ``j``. A single element is therefore rarely the minimum in several slots, which lowers the variance
of the Jaccard estimate. Once every slot of a set is filled, later ranks cannot lower any value, so a large set needs
only one random draw per element.
"""

import numpy as np

from pricetide.llm.words import GOLDEN_GAMMA, group_indices, mix64

EMPTY = np.iinfo(np.uint64).max

_HALF_BITS = np.uint64(32)
_LOW_HALF_MASK = np.uint64(2**32 - 1)


def compute_signatures(
    elements: np.ndarray, bounds: np.ndarray, num_slots: int
) -> np.ndarray:
    """Return one signature row per set of hashes ``elements[bounds[i]:bounds[i + 1]]``; all ``EMPTY`` for an empty set.

    Each value stores its rank in the upper 32 bits and its random fraction in the lower 32 bits.
    """
    signatures = np.full((len(bounds) - 1, num_slots), EMPTY)
    set_ids = group_indices(np.diff(bounds))[0]
    permutations = None
    for rank, seed in enumerate(
        np.arange(1, num_slots + 1, dtype=np.uint64) * GOLDEN_GAMMA
    ):
        random_bits = mix64(elements + seed)
        swap_indices = rank + (
            ((random_bits >> _HALF_BITS) * np.uint64(num_slots - rank)) >> _HALF_BITS
        ).view(np.int64)
        slot_indices = (
            swap_indices if rank == 0 else permutations[offsets + swap_indices]
        )
        np.minimum.at(
            signatures.ravel(),
            set_ids * num_slots + slot_indices,
            np.uint64(rank << 32) | (random_bits & _LOW_HALF_MASK),
        )

        active_indices = np.flatnonzero(_has_empty_slot(signatures, set_ids))
        if not len(active_indices):
            break
        if rank == 0:
            # Only active elements need a permutation. It is built by Fisher-Yates shuffle, one swap per rank.
            permutations = np.tile(
                np.arange(num_slots, dtype=np.min_scalar_type(num_slots)),
                len(active_indices),
            )
            offsets = np.arange(len(active_indices)) * num_slots
        else:
            offsets = offsets[active_indices]
        elements = elements[active_indices]
        set_ids = set_ids[active_indices]
        permutations[offsets + swap_indices[active_indices]] = permutations[
            offsets + rank
        ]
    return signatures


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each LSH band of consecutive slots in each signature. Different bands get different keys."""
    slot_hashes = mix64(
        signatures
        + np.arange(1, signatures.shape[1] + 1, dtype=np.uint64) * GOLDEN_GAMMA
    )
    return (
        slot_hashes.reshape(len(signatures), num_bands, -1).sum(axis=2).view(np.int64)
    )


def _has_empty_slot(signatures: np.ndarray, set_ids: np.ndarray) -> np.ndarray:
    """Return whether each element's set still has an empty slot. Only sets with active elements are checked."""
    set_starts = np.flatnonzero(np.diff(set_ids, prepend=-1))
    return np.repeat(
        signatures[set_ids[set_starts]].max(axis=1) == EMPTY,
        np.diff(set_starts, append=len(set_ids)),
    )
