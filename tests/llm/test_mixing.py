import random

import numpy as np
import pytest

from pricetide.llm.domains import train_domain_model
from pricetide.llm.mixing import compute_mixing_rates, build_mixture, resample
from pricetide.sources.scratch import materialize
from tests.frames import make_df, rows_of

DOMAINS = ["web", "code", "law"]
LABELS = "doc_id BIGINT, domain STRING"


@pytest.fixture
def corpus(spark, documents):
    """Return 900 mostly 'web' documents (every tenth is half 'law'), a model fit on the first 200, and true domains."""
    rng = random.Random(6)
    true_domains = rng.choices(DOMAINS, [7, 2, 1], k=900)

    def make_words(domain: str) -> list[str]:
        return [f"{domain}{rng.randrange(40)}" for _ in range(30)]

    docs_df = documents(
        *(
            make_words(domain) + make_words(domain if i % 10 else "law")
            for i, domain in enumerate(true_domains)
        )
    )
    labels_df = make_df(
        spark, LABELS, [(i, true_domains[i]) for i in range(200) if i % 10]
    )
    return docs_df, train_domain_model(docs_df, labels_df, DOMAINS), true_domains


def domain_tokens(rates_df, weight_col: str) -> np.ndarray:
    return sum(
        row[weight_col] * row.n_tokens * np.array(row.posterior)
        for row in rates_df.collect()
    )


@pytest.mark.parametrize("weights", [(1, 1, 2), (0, 3, 1)])
def test_expected_token_counts_match_targets(corpus, weights):
    rates_df = compute_mixing_rates(
        *corpus[:2], dict(zip(DOMAINS, weights)), total_tokens=40_000
    )
    assert domain_tokens(rates_df, "rate") == pytest.approx(
        10_000 * np.array(weights), abs=40
    )
    assert domain_tokens(rates_df, "copies") == pytest.approx(
        10_000 * np.array(weights), abs=2000
    )
    assert rates_df.filter("rate < 0 OR rate > 8 OR abs(copies - rate) >= 1").isEmpty()


def test_posteriors_distinguish_single_and_mixed_domain_documents(corpus):
    docs_df, model, true_domains = corpus
    for row in compute_mixing_rates(
        docs_df, model, dict.fromkeys(DOMAINS, 1)
    ).collect():
        if row.doc_id % 10 or true_domains[row.doc_id] == "law":
            assert row.domain == true_domains[row.doc_id] and max(row.posterior) > 0.99
        elif true_domains[row.doc_id] == "code":
            assert min(row.posterior[1:]) > 0.01


def test_build_mixture_matches_resample_without_shuffle(as_at_scale, corpus):
    docs_df = materialize(corpus[0])
    model = corpus[1]
    weights = dict.fromkeys(DOMAINS, 1)
    mixture_df = build_mixture(docs_df, model, weights, seed=3)
    assert rows_of(mixture_df) == rows_of(
        resample(docs_df, compute_mixing_rates(docs_df, model, weights, seed=3))
    )
    plan = mixture_df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


def test_infeasible_targets_are_approximated_and_logged(corpus, caplog):
    rates_df = compute_mixing_rates(*corpus[:2], {"web": 1, "law": 9}, max_rate=2)
    assert "were not met" in caplog.text
    assert set(rows_of(rates_df.filter("posterior[2] > 0.999"), "rate")) == {(2.0,)}
    with pytest.raises(ValueError):
        compute_mixing_rates(*corpus[:2], {"poetry": 1})


def test_handles_edge_case_rows(spark, awkward):
    labels_df = make_df(
        spark,
        LABELS,
        [(4, "web"), (4, "law"), (6, None), (6, "unknown"), (None, "code")],
    )
    model = train_domain_model(awkward, labels_df, DOMAINS)
    rates_df = compute_mixing_rates(
        awkward, model, {"web": 1}, total_tokens=2 * 320_001
    )
    assert rows_of(rates_df, "doc_id", "domain", "copies") == [
        (doc_id, "web", 2 * (doc_id > 3)) for doc_id in range(1, 7)
    ]
    for mixture_df in (
        resample(awkward, rates_df),
        build_mixture(awkward, model, {"web": 1}, total_tokens=2 * 320_001),
    ):
        assert (mixture_df.columns, rows_of(mixture_df, "doc_id")) == (
            awkward.columns,
            [(4,), (4,), (5,), (5,), (6,), (6,)],
        )
    empty_df = awkward.limit(0)
    assert compute_mixing_rates(
        empty_df, train_domain_model(empty_df, labels_df, DOMAINS), {"web": 1}
    ).isEmpty()
