import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from pricetide.llm.near_dedup import find_near_duplicates
from pricetide.llm.near_links import ComparisonBlock, Candidate
from pricetide.llm.superminhash import EMPTY, compute_signatures
from pricetide.llm.words import GOLDEN_GAMMA, sizes_to_bounds, mix64
from tests.frames import rows_of


def signature_without_early_stopping(elements: np.ndarray, n_slots: int) -> list[int]:
    signature = [EMPTY] * n_slots
    for element in elements:
        permutation = list(range(n_slots))
        for rank, draw in enumerate(
            mix64(
                element + np.arange(1, n_slots + 1, dtype=np.uint64) * GOLDEN_GAMMA
            ).tolist()
        ):
            swap_index = rank + ((draw >> 32) * (n_slots - rank) >> 32)
            permutation[rank], permutation[swap_index] = (
                permutation[swap_index],
                permutation[rank],
            )
            signature[permutation[rank]] = min(
                signature[permutation[rank]], rank << 32 | draw % 2**32
            )
    return signature


def test_early_stopping_does_not_change_signatures():
    sizes = [0, 1, 2, 9, 0, 300]
    elements = mix64(np.arange(sum(sizes), dtype=np.uint64))
    bounds = sizes_to_bounds(sizes)
    expected = [
        signature_without_early_stopping(part, 24)
        for part in np.split(elements, bounds[1:-1])
    ]
    assert compute_signatures(elements, bounds, 24).tolist() == expected


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    n_trials, n_slots = 2000, 64
    unions = mix64(np.arange(n_trials * 60, dtype=np.uint64)).reshape(n_trials, 60)
    set_pairs = unions[:, :45], unions[:, 15:]
    left, right = (
        compute_signatures(sets.ravel(), sizes_to_bounds([45] * n_trials), n_slots)
        for sets in set_pairs
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.7 * 0.25 / n_slots


def brute_force_near_dedup(texts: list[list[str]], size: int) -> list[tuple]:
    shingles = [
        {
            tuple(words[start : start + size])
            for start in range(max(len(words) - size + 1, 1))
        }
        for words in texts
    ]
    labels = list(range(len(texts)))
    for left, right in combinations(range(len(texts)), 2):
        if 100 * len(shingles[left] & shingles[right]) >= 80 * len(
            shingles[left] | shingles[right]
        ):
            min_label, max_label = sorted((labels[left], labels[right]))
            labels = [min_label if label == max_label else label for label in labels]
    return sorted(
        (
            (doc_id, len(shingles[doc_id]), label, doc_id == label)
            for doc_id, label in enumerate(labels)
        ),
        key=repr,
    )


@pytest.mark.parametrize(
    ("size", "block_shingles"), [(2, 500_000), (2, 1500), (5, 300)]
)
def test_components_match_brute_force_for_any_block_size(
    as_at_scale, documents, prose, size, block_shingles
):
    rng = random.Random(5)

    def mutate(words: list[str], n_edits: int) -> list[str]:
        edit_positions = rng.sample(range(len(words)), n_edits)
        return [
            prose(1)[0] if position in edit_positions else word
            for position, word in enumerate(words)
        ]

    base_text, edit_chain = prose(100), [prose(100)]
    for _ in range(40):
        edit_chain.append(mutate(edit_chain[-1], 8 // size))
    texts = [
        *(mutate(base_text, rng.randrange(9)) for _ in range(120)),
        *edit_chain,
        *map(prose, range(1, 60)),
    ]
    rng.shuffle(texts)
    result_df = find_near_duplicates(
        documents(*texts), size, block_shingles=block_shingles
    )
    assert rows_of(result_df) == brute_force_near_dedup(texts, size)


def test_prunes_group_comparisons_for_candidate_below_threshold(monkeypatch):
    def make_candidate(doc_id: int, shared: int) -> Candidate:
        return Candidate(
            doc_id,
            np.zeros(1),
            np.append(np.arange(shared), 1000 * doc_id + np.arange(100 - shared)),
        )

    group = [make_candidate(doc_id, shared=95) for doc_id in range(1, 51)]
    block = ComparisonBlock(group, Fraction(4, 5))
    compared = []
    block.meet(group)
    count_marked = block._count_marked
    monkeypatch.setattr(
        block,
        "_count_marked",
        lambda members: compared.extend(members) or count_marked(members),
    )
    block.meet([make_candidate(60, shared=75), make_candidate(61, shared=90)])
    assert len(compared) == 1
    assert dict(block.links()) == dict.fromkeys([*range(2, 51), 61], 1)


def test_similarity_threshold_is_inclusive(documents):
    result_df = find_near_duplicates(
        documents("a b c d e f", "A B C D E", "a b c d", "É", "é"), shingle_words=2
    )
    assert rows_of(result_df, "doc_id", "component_id") == [
        (0, 0),
        (1, 0),
        (2, 2),
        (3, 3),
        (4, 4),
    ]


def test_handles_edge_case_rows(awkward):
    result_df = find_near_duplicates(awkward)
    assert rows_of(result_df, "doc_id", "component_id") == [
        (1, 1),
        (2, 2),
        (3, 3),
        (4, 4),
        (5, 4),
        (6, 6),
    ]
    assert rows_of(result_df.filter("doc_id IN (1, 3, 6)"), "n_shingles") == [
        (0,),
        (0,),
        (1,),
    ]
    assert find_near_duplicates(awkward.limit(0)).isEmpty()
