"""Vectorized tokenization of text batches into flat arrays, avoiding per-word Python loops.

Words and word sequences are identified by 64-bit hashes that depend only on their bytes.
"""

from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = b" \t\n\x0b\x0c\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())
# 2**64 divided by the golden ratio: an odd constant whose multiples are evenly distributed.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

_GOLDEN_GAMMA_INVERSE = np.uint64(pow(int(GOLDEN_GAMMA), -1, 2**64))
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous group, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def group_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group index and position within its group, given the sizes of contiguous groups."""
    group_ids = np.repeat(np.arange(len(sizes)), sizes)
    return group_ids, np.arange(len(group_ids)) - sizes_to_bounds(sizes)[group_ids]


def distinct_per_group(
    values: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each group, returning the values and the new group offsets."""
    values = values.copy()
    for start, end in pairwise(bounds.tolist()):
        values[start:end].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[bounds] = True
    distinct_indices = np.flatnonzero(is_first[:-1])
    return values[distinct_indices], np.searchsorted(distinct_indices, bounds)


class TokenizedTexts:
    """A batch of texts split into words on the bytes in ``separators``, which must include the space character.

    Text ``i`` spans words ``bounds[i]`` to ``bounds[i + 1]`` (exclusive); word ``j`` is ``data[starts[j]:ends[j]]``.
    """

    def __init__(self, texts: pa.Array, separators: bytes = WHITE_SPACE):
        # Padding separates the texts and makes an 8-byte read safe at any offset within a word.
        padded = pc.binary_join_element_wise(texts.cast(pa.string()), "", " " * 8)
        offsets = sizes_to_bounds(pc.binary_length(padded).to_numpy())
        self.data = padded.buffers()[2].to_pybytes()[: offsets[-1]]
        in_word = np.frombuffer(
            self.data.translate(bytes(byte not in separators for byte in range(256))),
            bool,
        )
        word_boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        self.starts = word_boundaries[0::2].copy()
        self.ends = word_boundaries[1::2].copy()
        self.bounds = np.searchsorted(self.starts, offsets)
        self.counts = np.diff(self.bounds)

    @cached_property
    def hashes(self) -> np.ndarray:
        return self._hash_bytes(self.ends - self.starts)

    def stem_hashes(self, length: int) -> np.ndarray:
        """Hash the first ``length`` bytes of each word, remixing so the results differ from whole-word hashes."""
        return mix64(self._hash_bytes(np.minimum(self.ends - self.starts, length)))

    def sequence_hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash each word sequence ``[start, end)`` in constant time."""
        prefix_sums, inverse_powers = self._polynomial
        return mix64((prefix_sums[end] - prefix_sums[start]) * inverse_powers[start])

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return ``size``-word shingle hashes and per-text offsets. A shorter, non-empty text yields one shingle."""
        counts = np.maximum(self.counts - size + 1, np.minimum(self.counts, 1))
        text_ids, positions = group_indices(counts)
        starts = self.bounds[text_ids] + positions
        return self.sequence_hashes(
            starts, starts + np.minimum(self.counts, size)[text_ids]
        ), sizes_to_bounds(counts)

    def strings(self) -> pa.Array:
        """Return the words as an Arrow string array."""
        offsets = np.concatenate(
            [[0], np.column_stack([self.starts, self.ends]).ravel()]
        ).astype(np.int32)
        gaps_and_words = pa.StringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(self.data)
        )
        return gaps_and_words.take(np.arange(1, len(offsets) - 1, 2))

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        num_words = len(self.starts)
        prefix_sums = np.zeros(num_words + 1, np.uint64)
        np.cumsum(
            self.hashes * np.cumprod(np.full(num_words, GOLDEN_GAMMA)),
            out=prefix_sums[1:],
        )
        return prefix_sums, np.cumprod(np.full(num_words, _GOLDEN_GAMMA_INVERSE))

    def _hash_bytes(self, lengths: np.ndarray) -> np.ndarray:
        uint64_view = np.ndarray(
            max(len(self.data) - 7, 0), "<u8", self.data, strides=(1,)
        )

        def hash_blocks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            return mix64(
                (uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
                + remaining.view(np.uint64) * GOLDEN_GAMMA
            )

        hashes = hash_blocks(self.starts, lengths)
        long_word_ids = np.flatnonzero(lengths > 8)
        group_ids, block_ids = group_indices((lengths[long_word_ids] - 1) // 8)
        word_ids = long_word_ids[group_ids]
        byte_offsets = 8 * (block_ids + 1)
        np.add.at(
            hashes,
            word_ids,
            mix64(
                hash_blocks(
                    self.starts[word_ids] + byte_offsets,
                    lengths[word_ids] - byte_offsets,
                )
            ),
        )
        return hashes
