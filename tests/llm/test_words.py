import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from pricetide.llm.batches import iter_chunks
from pricetide.llm.words import TokenizedTexts, distinct_per_group

TEXTS = st.lists(st.text("ab\x00é😀\u00a0 \n\x0b", max_size=40), min_size=1, max_size=6)


def split(text: str) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_tokenizes_on_ascii_whitespace(texts):
    words = TokenizedTexts(pa.array(["skipped", *texts]).slice(1))
    strings = words.strings().to_pylist()
    assert [strings[start:end] for start, end in pairwise(words.bounds)] == list(
        map(split, texts)
    )


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 3))
def test_shingle_hashes_match_iff_shingles_are_equal(texts, size):
    expected = [
        tuple(words[start : start + size])
        for words in map(split, texts)
        for start in range(max(len(words) - size + 1, bool(words)))
    ]
    hashes = TokenizedTexts(pa.array(texts)).shingles(size)[0].tolist()
    assert len(hashes) == len(expected)
    assert len(set(zip(hashes, expected))) == len(set(hashes)) == len(set(expected))


def test_long_word_hash_depends_on_chunk_order():
    assert (
        len(
            set(
                TokenizedTexts(
                    pa.array(["11111111aaaaaaaabbbbbbbb 11111111bbbbbbbbaaaaaaaa"])
                ).hashes
            )
        )
        == 2
    )


def test_distinct_per_group_deduplicates_only_within_groups():
    values, bounds = distinct_per_group(
        np.array([2, 1, 2, 2, 2]), np.array([0, 3, 3, 5])
    )
    assert (values.tolist(), bounds.tolist()) == ([1, 2, 2], [0, 2, 2, 3])


def test_iter_chunks_yields_each_row_once():
    batch = pa.record_batch(
        {"text": ["x" * length for length in (10, 5000, 0, 0, 900)]}
    )
    chunks = list(iter_chunks(iter([batch, batch.slice(0, 0)]), chunk_bytes=1000))
    assert len(chunks) > 1 and pa.concat_batches(chunks) == batch
