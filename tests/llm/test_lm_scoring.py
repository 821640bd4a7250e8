import random
from collections import Counter
from math import log10

import numpy as np
import pyarrow as pa
import pytest

from pricetide.llm.lm_scoring import SMOOTHING, score_documents, train_language_model
from pricetide.llm.words import TokenizedTexts
from tests.frames import rows_of


@pytest.mark.parametrize("common_tokens", [0, 50, 2**18])
def test_base_scores_match_brute_force_for_any_common_token_limit(
    as_at_scale, documents, prose, common_tokens
):
    texts = [prose(length) for length in range(0, 200, 4)]
    counts = Counter(token for words in texts[:40] for token in (*words, "the end"))
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)

    docs_df = documents(*texts)
    model = train_language_model(
        docs_df.filter("doc_id < 40"),
        table_bits=10,
        rounds=1,
        common_tokens=common_tokens,
    )
    for row in score_documents(docs_df, model).collect():
        token_counts = [counts[token] for token in (*texts[row.doc_id], "the end")]
        assert (row.n_tokens, row.n_known) == (
            len(token_counts),
            np.count_nonzero(token_counts),
        )
        assert row.base_score == pytest.approx(
            sum(log10((count + 0.1) / smoothed_total) for count in token_counts)
        )


def test_held_out_text_scores_higher_than_shuffled_text(documents):
    rng = random.Random(8)

    def generate_sentences() -> list[str]:
        """Generate four-word sentences where word 2 is predictable from word 1, and word 4 only by skipping word 3."""
        topics = rng.choices(range(20), k=30)
        return " ".join(
            f"a{topic} b{topic} x{rng.randrange(99)} c{topic}" for topic in topics
        ).split()

    held_out = generate_sentences()
    docs_df = documents(
        held_out,
        rng.sample(held_out, len(held_out)),
        *(generate_sentences() for _ in range(1500)),
    )
    model = train_language_model(docs_df.filter("doc_id > 1"))
    ordered, shuffled = sorted(
        score_documents(docs_df.filter("doc_id <= 1"), model).collect()
    )
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert shuffled.score < ordered.base_score < ordered.score / 0.6


def test_next_token_probabilities_sum_to_one(documents, prose):
    model = train_language_model(
        documents(*(["once", "upon", "a", *prose(40)] for _ in range(300)))
    )
    tokens, counts = (column.to_numpy() for column in model.counts.toArrow().columns)
    context_hashes = TokenizedTexts(pa.array(["once upon"])).hashes.view(np.int64)
    trigrams = np.column_stack([np.tile(context_hashes, (len(tokens), 1)), tokens])
    gains = model.context.log10_gains(trigrams.ravel(), np.arange(len(tokens) + 1) * 3)[
        2::3
    ]
    unigram_probs = (counts + SMOOTHING) / (
        model.tokens + SMOOTHING * (model.distinct_tokens + 1)
    )
    assert unigram_probs @ 10**gains == pytest.approx(1, abs=1e-4)
    assert gains.max() > 1


def test_handles_edge_case_rows(awkward):
    scores_df = score_documents(awkward, train_language_model(awkward))
    assert rows_of(scores_df, "doc_id", "n_tokens") == [
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 160_001),
        (5, 160_001),
        (6, 2),
    ]
    assert (
        scores_df.filter("n_known = n_tokens AND score < 0")
        .selectExpr("round(score, 3)")
        .distinct()
        .count()
        == 3
    )
    untrained_model = train_language_model(awkward.limit(0))
    assert set(
        rows_of(
            score_documents(awkward, untrained_model), "n_known", "round(perplexity, 5)"
        )
    ) == {(0, 1)}
    assert score_documents(awkward.limit(0), untrained_model).isEmpty()
