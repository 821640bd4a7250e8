"""Tests for the toxicity classifier. The insults and threats are synthetic nonsense words."""

import random

import numpy as np

from pricetide.llm.classifier_chain import SparseBinaryMatrix, fit_chain, predict_chain
from pricetide.llm.toxicity import score_toxicity, train_toxicity, filter_non_toxic
from pricetide.sources.scratch import materialize
from tests.frames import make_df, rows_of

MARKERS = {"insult": ["blorp", "snarfle", "grubnik"], "threat": ["zapzap", "kaboom"]}


def test_classifies_held_out_documents(spark, as_at_scale, documents, prose):
    rng, texts, labels = random.Random(4), [], []
    for doc_id in range(600):
        flags = [rng.random() < 0.15 for _ in MARKERS]
        toxic_words = [
            word
            for words, flag in zip(MARKERS.values(), flags)
            if flag
            for word in rng.sample(words, 2)
        ]
        # Held-out texts have just one marker per category, uppercased and punctuated, in much longer prose.
        uppercase_words = [f"{word.upper()}!" for word in toxic_words[::2]]
        texts.append(
            prose(60) + toxic_words if doc_id < 450 else prose(600) + uppercase_words
        )
        labels.append((doc_id, *map(int, flags)))
    docs = documents(*texts)
    train_labels = make_df(spark, "doc_id BIGINT, insult INT, threat INT", labels[:450])
    model = train_toxicity(docs, train_labels, list(MARKERS))
    scores = score_toxicity(docs.filter("doc_id >= 450"), model, reject_on=["threat"])
    assert (
        rows_of(scores, "doc_id", "INT(p_insult > 0.5)", "INT(rejected)")
        == labels[450:]
    )


def test_rejected_documents_are_dropped_without_a_shuffle(
    spark, as_at_scale, documents, prose
):
    docs = documents(
        *(prose(40) + ["blorp"] * (doc_id % 4 == 0) for doc_id in range(200))
    )
    model = train_toxicity(
        docs,
        spark.range(150).selectExpr("id AS doc_id", "id % 4 = 0 AS insult"),
        ["insult"],
    )
    non_toxic_df = filter_non_toxic(materialize(docs), model)
    assert rows_of(non_toxic_df) == rows_of(docs.filter("doc_id % 4 > 0"))
    assert (
        "Exchange" not in non_toxic_df._jdf.queryExecution().executedPlan().toString()
    )


def test_chain_uses_earlier_predictions_as_features():
    """Thirty features indicate both categories, but texts with the last five are unlabeled for the second category."""
    features = SparseBinaryMatrix(
        np.arange(300), np.arange(300) // 10, size=600, width=30
    )
    labels = np.repeat([[1, 1], [1, np.nan], [0, 0]], [250, 50, 300], axis=0)
    classifiers = fit_chain(features, labels, np.arange(600) % 4, penalty=0.3)
    assert (predict_chain(classifiers, features)[250:300, 1] > 0.5).all()


def test_chain_does_not_rely_on_overfitted_predictions():
    labels = np.random.default_rng(0).integers(2, size=200).astype(float)
    identity_features = SparseBinaryMatrix(
        np.arange(200), np.arange(200), size=200, width=200
    )
    classifiers = fit_chain(
        identity_features,
        np.column_stack([labels, labels]),
        np.arange(200) % 4,
        penalty=0.05,
    )
    assert classifiers[1].weights[-1] <= 0


def test_handles_edge_case_rows(spark, awkward):
    labels = make_df(
        spark,
        "doc_id BIGINT, toxic INT",
        [(1, 0), (4, None), (6, 0), (6, 0), (None, 1), (99, 1)],
    )
    for model in (
        train_toxicity(awkward, labels, ["toxic"]),
        train_toxicity(awkward.limit(0), labels, ["toxic"]),
    ):
        assert rows_of(score_toxicity(awkward, model), "doc_id", "rejected") == [
            (doc_id, False) for doc_id in range(1, 7)
        ]
        assert score_toxicity(awkward.limit(0), model).isEmpty()
    non_toxic_df = filter_non_toxic(awkward, model)
    assert (non_toxic_df.columns, rows_of(non_toxic_df, "doc_id")) == (
        awkward.columns,
        [(doc_id,) for doc_id in range(1, 7)],
    )
    assert filter_non_toxic(awkward.limit(0), model).isEmpty()
