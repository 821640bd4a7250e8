import random
from itertools import chain

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pricetide.llm.fm_index import FmIndex
from pricetide.llm.substring_dedup import remove_duplicate_substrings
from pricetide.llm.words import sizes_to_bounds
from tests.frames import rows_of


def sequences_with_owners(max_symbol: int):
    sequence = st.lists(st.integers(0, max_symbol), max_size=40)
    return st.lists(st.tuples(sequence, st.integers(0, 5)), min_size=1, max_size=6)


def as_arrays(
    pairs: list[tuple[list[int], int]],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    sequences, owners = zip(*pairs)
    return (
        np.array(list(chain(*sequences)), int),
        sizes_to_bounds(list(map(len, sequences))),
        np.array(owners),
    )


@settings(deadline=None, database=None, max_examples=300)
@given(sequences_with_owners(2), sequences_with_owners(4))
def test_matching_statistics_match_brute_force(indexed, queries):
    expected = [
        max(
            length
            for length in range(len(sequence) - start + 1)
            if not length
            or any(
                bytes(sequence[start : start + length]) in bytes(text)
                for text, owner in indexed
                if owner < owner_limit
            )
        )
        for sequence, owner_limit in indexed + queries
        for start in range(len(sequence))
    ]
    assert (
        FmIndex(*as_arrays(indexed))
        .matching_statistics(*as_arrays(indexed + queries))
        .tolist()
        == expected
    )


def brute_force_substring_dedup(texts: list[list[str]], window: int) -> list[tuple]:
    seen, results = set(), []
    for doc_id, words in enumerate(texts):
        windows = {
            start: tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        }
        removed = {
            start + offset
            for start, ngram in windows.items()
            if ngram in seen
            for offset in range(window)
        }
        seen.update(windows.values())
        deduped_text = " ".join(
            word for position, word in enumerate(words) if position not in removed
        )
        results.append((doc_id, len(words), len(removed), deduped_text))
    return sorted(results, key=repr)


@pytest.mark.parametrize(
    ("window", "shard_words"), [(50, 500_000), (50, 400), (12, 150), (3, 100)]
)
def test_dedup_matches_brute_force_across_shard_sizes(
    as_at_scale, documents, prose, window, shard_words
):
    rng, common = random.Random(3), prose(130)
    texts = [
        ["again"] * 200,
        ["again"] * 70,
        ["to", "fro"] * 60,
        ["fro", "to"] * 25,
        common[:49] + common[:49],
    ]
    for _ in range(80):
        source = rng.choice([common, rng.choice(texts)])
        start = rng.randrange(30)
        texts.append(
            prose(rng.randrange(40))
            + source[start : start + rng.randint(45, 110)]
            + prose(20)
        )
    rng.shuffle(texts)
    actual = remove_duplicate_substrings(documents(*texts), window, shard_words)
    assert rows_of(
        actual, "doc_id", "n_words", "n_removed", "text"
    ) == brute_force_substring_dedup(texts, window)


def test_reports_spans_as_word_offsets_and_keeps_intra_document_repeats(documents):
    actual = remove_duplicate_substrings(
        documents("a b c a b c", "a\tb  c X A b c a", "b c a"), window=3
    )
    results_by_doc = {
        row.doc_id: ([tuple(span) for span in row.removed], row.text)
        for row in actual.collect()
    }
    assert results_by_doc == {
        0: ([], "a b c a b c"),
        1: ([(0, 3), (5, 8)], "X A"),
        2: ([(0, 3)], ""),
    }


def test_handles_edge_case_rows(awkward):
    expected = [
        (1, 0, 0),
        (2, 0, 0),
        (3, 0, 0),
        (4, 160_000, 0),
        (5, 160_000, 160_000),
        (6, 1, 0),
    ]
    assert (
        rows_of(remove_duplicate_substrings(awkward), "doc_id", "n_words", "n_removed")
        == expected
    )
    assert remove_duplicate_substrings(awkward.limit(0)).isEmpty()
