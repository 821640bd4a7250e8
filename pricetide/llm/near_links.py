"""Verify near-duplicate candidates within one block of documents and cluster them with union-find."""

from collections.abc import Iterable, Iterator, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from pricetide.llm.words import sizes_to_bounds


class Candidate(NamedTuple):
    """A candidate document, identified by the smallest id in its current component."""

    component: int
    bands: np.ndarray
    shingles: np.ndarray


class ComparisonBlock:
    """Holds a block's *members* in memory and compares a stream of *probe* documents against them.

    Only documents that share a band and are not yet connected are compared, so a group of near duplicates costs about
    one comparison per document. A probe's overlap with the union of all members is an upper bound on its overlap with
    any one member, so most probes that only resemble a group are pruned without a pairwise comparison.
    """

    def __init__(self, members: Sequence[Candidate], threshold: Fraction):
        self.threshold = threshold
        self.bands = np.stack([member.bands for member in members], axis=1)
        self.sizes = np.array([len(member.shingles) for member in members])
        self.universe, shingle_ids = np.unique(
            np.concatenate([member.shingles for member in members]), return_inverse=True
        )
        self.shingle_numbers = np.split(shingle_ids, sizes_to_bounds(self.sizes)[1:-1])
        self.marked = np.zeros(len(self.universe), bool)
        self.roots = np.array([member.component for member in members])
        self.parents: dict[int, int] = {}

    def meet(self, probes: Iterable[Candidate]) -> None:
        """Merge each probe's component with those of all members that meet the similarity threshold."""
        for probe in probes:
            shared_bands = (self.bands == probe.bands[:, None]).sum(
                axis=0, dtype=np.int16
            )
            candidates = np.flatnonzero(
                (shared_bands > 0) & (self.roots != self._find(probe.component))
            )
            if len(candidates):
                self._compare(
                    probe,
                    candidates[np.argsort(-shared_bands[candidates], kind="stable")],
                )

    def links(self) -> Iterator[tuple[int, int]]:
        """Return ``(component, root)`` for each component that was merged into one with a smaller id."""
        return ((component, self._find(component)) for component in list(self.parents))

    def _compare(self, probe: Candidate, candidates: np.ndarray) -> None:
        """Verify candidates in growing batches, most likely first, since each match resolves a whole component."""
        shingle_ids = np.searchsorted(self.universe, probe.shingles)
        shingle_ids = shingle_ids[
            self.universe.take(shingle_ids, mode="clip") == probe.shingles
        ]
        candidates = self._similar(
            probe, candidates, np.minimum(self.sizes[candidates], len(shingle_ids))
        )
        self.marked[shingle_ids] = True
        batch_size = 1
        while len(candidates):
            batch = candidates[:batch_size]
            candidates = candidates[batch_size:]
            batch_size = 16 * batch_size
            for root in np.unique(
                self.roots[self._similar(probe, batch, self._count_marked(batch))]
            ).tolist():
                self._unite(probe.component, root)
            candidates = candidates[
                self.roots[candidates] != self._find(probe.component)
            ]
        self.marked[shingle_ids] = False

    def _count_marked(self, member_indices: np.ndarray) -> np.ndarray:
        is_marked = self.marked[
            np.concatenate([self.shingle_numbers[i] for i in member_indices.tolist()])
        ]
        return np.add.reduceat(
            is_marked, sizes_to_bounds(self.sizes[member_indices])[:-1], dtype=np.int64
        )

    def _similar(
        self,
        probe: Candidate,
        member_indices: np.ndarray,
        intersection_sizes: np.ndarray,
    ) -> np.ndarray:
        """Filter to members whose Jaccard similarity to the probe meets the threshold, given ``intersection_sizes``."""
        union_sizes = (
            self.sizes[member_indices] + len(probe.shingles) - intersection_sizes
        )
        return member_indices[
            intersection_sizes * self.threshold.denominator
            >= union_sizes * self.threshold.numerator
        ]

    def _find(self, component: int) -> int:
        root = component
        while root in self.parents:
            root = self.parents[root]
        while component != root:
            self.parents[component], component = root, self.parents[component]
        return root

    def _unite(self, left: int, right: int) -> None:
        low, high = sorted((self._find(left), self._find(right)))
        if low != high:
            self.parents[high] = low
            self.roots[self.roots == high] = low
