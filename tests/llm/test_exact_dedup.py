from pricetide.llm import exact_dedup
from pricetide.llm.exact_dedup import find_exact_duplicates
from tests.frames import rows_of


def test_ignores_only_ascii_case_and_keeps_last_duplicate(as_at_scale, documents):
    docs_df = documents(
        "Äb", "ÄB", "äb", "Äb ", "x" * 99 + "a", "x" * 99 + "b", "X" * 99 + "A"
    )
    assert rows_of(find_exact_duplicates(docs_df)) == [
        (0, 1, 2, False),
        (1, 1, 2, True),
        (2, 2, 1, True),
        (3, 3, 1, True),
        (4, 6, 2, False),
        (5, 5, 1, True),
        (6, 6, 2, True),
    ]


def test_hashes_only_texts_with_same_length_and_prefix(documents, monkeypatch):
    hashed_dfs = []
    text_digests = exact_dedup.text_digests
    monkeypatch.setattr(
        exact_dedup,
        "text_digests",
        lambda df: hashed_dfs.append(df) or text_digests(df),
    )
    find_exact_duplicates(documents("abc", "abd", "xyz", "abcd"), prefix_length=2)
    assert rows_of(*hashed_dfs, "text") == [("abc",), ("abd",)]


def test_counts_all_duplicates_in_skewed_group(as_at_scale, documents):
    result_df = find_exact_duplicates(
        documents(*(f"text {doc_id % 3 and doc_id}" for doc_id in range(600)))
    )
    assert set(
        rows_of(result_df.filter("doc_id % 3 = 0"), "keep_id", "group_size")
    ) == {(597, 200)}
    assert result_df.filter("kept").count() == 401


def test_handles_edge_case_rows(awkward):
    expected = [(1, 2, 2), (2, 2, 2), (3, 3, 1), (4, 5, 2), (5, 5, 2), (6, 6, 1)]
    assert (
        rows_of(find_exact_duplicates(awkward), "doc_id", "keep_id", "group_size")
        == expected
    )
    assert find_exact_duplicates(awkward.limit(0)).isEmpty()
