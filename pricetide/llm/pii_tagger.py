"""Character-level PII tagging: training on labelled snippets and inference on texts of any length."""

import random
import re
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from string import ascii_lowercase, digits, punctuation, whitespace

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from pricetide.llm.bilstm_crf import OUTSIDE, BiLstmCrf
from pricetide.llm.pii_patterns import Span, is_plausible
from pricetide.llm.words import sizes_to_bounds, group_indices

# Number of characters in a training example.
SNIPPET_LENGTH = 80
# A window is STRIDE characters plus MARGIN on each side, so any span up to 2 * MARGIN long fits entirely in one window.
STRIDE, MARGIN = 448, 32

_INFERENCE_BATCH_SIZE = 512
_TRAIN_BATCH_SIZE = 48
# Letters are lowercased and whitespace is normalized to a space. Other characters share one out-of-vocabulary symbol.
_ALPHABET = " " + ascii_lowercase + digits + punctuation
_SYMBOL_LOOKUP = np.array(
    [
        (
            0
            if chr(code) in whitespace
            else _ALPHABET.find(chr(code).lower()) % (len(_ALPHABET) + 1)
        )
        for code in range(129)
    ],
    np.uint8,
)

Snippet = tuple[str, Sequence[Span]]


class Tagger:
    """BIO tagger for spans of the given ``kinds``. Kind ``k`` uses begin tag ``2k + 1`` and inside tag ``2k + 2``."""

    def __init__(self, kinds: Sequence[str], seed: int = 0):
        self.kinds = list(kinds)
        self.network = BiLstmCrf(len(_ALPHABET) + 1, 2 * len(kinds) + 1, seed=seed)

    def fit(self, snippets: Sequence[Snippet], steps: int, seed: int = 0) -> "Tagger":
        """Train on labelled snippets, augmenting about half of the spans. Runs no steps if there are no spans."""
        rng = random.Random(seed)
        batches = []
        for _ in range(steps if any(spans for _, spans in snippets) else 0):
            examples = [
                self._example(*snippet, rng)
                for snippet in rng.choices(snippets, k=_TRAIN_BATCH_SIZE)
            ]
            batches.append(tuple(np.column_stack(part) for part in zip(*examples)))
        self.network.fit(batches)
        return self

    def spans(self, texts: Sequence[str]) -> list[list[Span]]:
        """Predict spans for each text over sliding windows, keeping the best set of non-overlapping candidates."""
        window_size = STRIDE + 2 * MARGIN
        window_counts = np.array([-(-len(text) // STRIDE) for text in texts])
        padded_lengths = window_counts * STRIDE + window_size
        padded = "".join(
            (" " * MARGIN + text).ljust(length)
            for text, length in zip(texts, padded_lengths)
        )
        text_indices, window_positions = group_indices(window_counts)
        starts = (
            sizes_to_bounds(padded_lengths)[text_indices] + window_positions * STRIDE
        )
        windows = sliding_window_view(_encode_text(padded), window_size)
        # Characters near the middle of a window get more weight because they have more context on both sides.
        cumulative_weights = sizes_to_bounds(
            np.minimum(np.arange(1, window_size + 1), np.arange(window_size, 0, -1))
        )

        candidates_by_text = [[] for _ in texts]
        for batch_start in range(0, len(starts), _INFERENCE_BATCH_SIZE):
            tags = self.network.decode(
                np.ascontiguousarray(
                    windows[starts[batch_start : batch_start + _INFERENCE_BATCH_SIZE]].T
                )
            )
            for window in np.flatnonzero(tags.any(axis=0)):
                text_index = text_indices[batch_start + window]
                offset = int(window_positions[batch_start + window]) * STRIDE - MARGIN
                for kind, start, end in self._tagged_spans(tags[:, window]):
                    span = Span(
                        kind,
                        max(start + offset, 0),
                        min(end + offset, len(texts[text_index])),
                    )
                    if _is_valid_span(span, texts[text_index]):
                        candidates_by_text[text_index].append(
                            (span, cumulative_weights[end] - cumulative_weights[start])
                        )
        return [
            select_non_overlapping_spans(candidates)
            for candidates in candidates_by_text
        ]

    def _example(
        self, text: str, spans: Sequence[Span], rng: random.Random
    ) -> tuple[np.ndarray, np.ndarray]:
        augmented, tags, cursor = "", [], 0
        for kind, start, end in sorted(spans, key=lambda span: (span[1], -span[2])):
            if start >= cursor:
                value = (
                    augment_format(kind, text[start:end], rng)
                    if rng.random() < 0.5
                    else text[start:end]
                )
                begin_tag = 2 * self.kinds.index(kind) + 1
                tags += (
                    [OUTSIDE] * (start - cursor)
                    + [begin_tag]
                    + [begin_tag + 1] * (len(value) - 1)
                )
                augmented = augmented + text[cursor:start] + value
                cursor = end
        augmented = (augmented + text[cursor:]).ljust(SNIPPET_LENGTH)[:SNIPPET_LENGTH]
        return _encode_text(augmented), np.array(
            (tags + [OUTSIDE] * SNIPPET_LENGTH)[:SNIPPET_LENGTH]
        )

    def _tagged_spans(self, tags: np.ndarray) -> Iterator[Span]:
        kind_ids = (tags + 1) // 2
        bounds = np.flatnonzero(
            (np.diff(kind_ids, prepend=0, append=0) != 0)
            | np.append(tags % 2 == 1, False)
        ).tolist()
        return (
            Span(self.kinds[kind_ids[start] - 1], start, end)
            for start, end in zip(bounds, bounds[1:])
            if kind_ids[start]
        )


def augment_format(kind: str, value: str, rng: random.Random) -> str:
    """Rewrite ``value`` in a common alternative format that the standard patterns miss."""
    match kind:
        case "email":
            return value.replace("@", rng.choice([" [at] ", "[at]", " (at) ", "(at)"]))
        case "ip":
            return value.replace(".", "[.]")
        case "card":
            return rng.choice(" -.").join(re.findall("[0-9]{1,4}", value)) or value
        case "phone":
            national_number = re.sub(r"^\+[0-9]{1,3}[ .-]", "", value)
            return (
                rng.choice(
                    [
                        national_number,
                        rng.choice("-.").join(re.findall("[0-9]+", national_number)),
                    ]
                )
                or value
            )
    return value


def select_non_overlapping_spans(
    candidates: Sequence[tuple[Span, float]],
) -> list[Span]:
    """Select the non-overlapping spans with the maximum total weight, using weighted interval scheduling."""
    candidates = sorted(candidates, key=lambda candidate: candidate[0].end)
    ends = [span.end for span, _ in candidates]
    best_weights = [0]
    for span, weight in candidates:
        best_weights.append(
            max(best_weights[-1], best_weights[bisect_right(ends, span.start)] + weight)
        )
    selected, remaining = [], len(candidates)
    while remaining:
        if best_weights[remaining] == best_weights[remaining - 1]:
            remaining -= 1
        else:
            selected.append(candidates[remaining - 1][0])
            remaining = bisect_right(ends, selected[-1].start)
    return selected[::-1]


def _is_valid_span(span: Span, text: str) -> bool:
    """Check that the span passes validation for its kind and is not part of a longer word or number."""
    adjacent_chars = (
        text[max(span.start - 1, 0) : span.start] + text[span.end : span.end + 1]
    )
    value = text[span.start : span.end]
    return (
        span.start < span.end
        and not any(map(str.isalnum, adjacent_chars))
        and is_plausible(span.kind, value)
    )


def _encode_text(text: str) -> np.ndarray:
    return _SYMBOL_LOOKUP.take(
        np.frombuffer(text.encode("utf-32-le"), np.uint32), mode="clip"
    )
