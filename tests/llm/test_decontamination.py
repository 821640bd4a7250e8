import random

import pytest

from pricetide.llm.decontamination import detect_contamination
from tests.frames import make_df, rows_of

ITEMS = "item_id BIGINT, text STRING"


def shingles(words: list[str]) -> set[tuple]:
    return {tuple(words[start : start + 5]) for start in range(len(words) - 4)}


@pytest.mark.parametrize(("threshold", "block_bytes"), [(0.8, 2**26), (0.5, 30_000)])
def test_detection_matches_brute_force_for_all_item_sizes(
    spark, as_at_scale, documents, prose, threshold, block_bytes
):
    rng, shared_prefix = random.Random(9), prose(6)
    items = [prose(length) for length in (5, 6, 8, 130, 700)] + [
        shared_prefix + prose(length) for length in range(5, 70, 2)
    ]
    texts = [shared_prefix]
    for item in items * 4:
        offset = rng.randrange(len(item))
        full_item = item
        suffix = item[offset // 2 :]
        fragmented = item[offset:] + prose(300) + item[: offset + 4]
        texts.append(
            prose(rng.choice([0, 50, 5000]))
            + rng.choice([full_item, suffix, fragmented])
            + prose(offset % 3)
        )

    benchmark_shingles = list(map(shingles, items))
    expected = []
    for doc_id, doc_set in enumerate(map(shingles, texts)):
        containment = {
            item: len(doc_set & item_set) / len(item_set)
            for item, item_set in enumerate(benchmark_shingles)
        }
        matches = {
            item: score for item, score in containment.items() if score >= threshold
        }
        expected.append(
            (doc_id, bool(matches), list(matches), max(matches.values(), default=0.0))
        )
    benchmark_df = make_df(spark, ITEMS, enumerate(map(" ".join, items)))
    result_df = detect_contamination(
        documents(*texts), benchmark_df, threshold=threshold, block_bytes=block_bytes
    )
    assert rows_of(result_df) == sorted(expected, key=repr)


def test_ignores_case_and_punctuation(spark, documents):
    benchmark_df = make_df(
        spark, ITEMS, [(7, "Where is the café, and when does it open?")]
    )
    docs_df = documents(
        "Q: WHERE IS | THE CAFÉ and when\ndoes it open!! A: never",
        "where is the café and why",
    )
    assert rows_of(
        detect_contamination(docs_df, benchmark_df), "doc_id", "item_ids"
    ) == [(0, [7]), (1, [])]


def test_handles_edge_case_rows(spark, awkward, long_text, with_clashing_columns):
    suffix = " ".join(long_text.split()[-20:])
    items = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, suffix),
        (4, suffix),
        (5, suffix),
        (None, "One"),
    ]
    benchmark_df = with_clashing_columns(make_df(spark, ITEMS, items))
    result_df = detect_contamination(awkward, benchmark_df)
    assert result_df.count() == 6
    assert rows_of(result_df.filter("contaminated"), "doc_id", "item_ids") == [
        (4, [4, 5]),
        (5, [4, 5]),
        (6, []),
    ]
    assert (
        rows_of(detect_contamination(awkward, benchmark_df.limit(0)), "contaminated")
        == [(False,)] * 6
    )
    assert detect_contamination(awkward.limit(0), benchmark_df).isEmpty()
