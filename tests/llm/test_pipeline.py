import pytest

import corpus_pipeline
from tests.frames import make_df, rows_of

DOCUMENTS = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
LANGUAGES = ("en", "en", "en", "en", "en", "de", "es", "fr")
CLEAN, TOXIC = range(240), range(240, 280)
COPY, NEAR_COPY, LEAK, BLANK = 300, 301, 302, 303


@pytest.fixture
def folder(spark, tmp_path, prose) -> str:
    """Write input tables with rows for each stage to drop. A nonsense word stands in for toxic content."""

    def make_row(
        doc_id: int, *extra_words: str, words: list[str] | None = None
    ) -> tuple:
        language = LANGUAGES[doc_id % len(LANGUAGES)]
        return (
            doc_id,
            " ".join([*(words or prose(80) + [language] * 40), *extra_words]),
            language,
            None,
            None,
        )

    benchmark_item = prose(25)
    rows = [
        *map(make_row, CLEAN),
        *(make_row(doc_id, "blorp") for doc_id in TOXIC),
        make_row(LEAK, *benchmark_item),
    ]
    rows += [
        make_row(COPY, words=[rows[4][1]]),
        make_row(NEAR_COPY, "more", words=[rows[5][1]]),
        (BLANK, None, None, None, None),
    ]
    tables = {
        "documents": make_df(
            spark, DOCUMENTS, [*rows, rows[0], (None, "without an id", "en", "web", 13)]
        ),
        "labels": spark.range(20, 270).selectExpr(
            "id AS doc_id", "1 AS quality", f"INT(id >= {TOXIC.start}) AS toxic"
        ),
        "benchmark": make_df(
            spark, "item_id BIGINT, text STRING", [(1, " ".join(benchmark_item))]
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_each_stage_drops_only_expected_documents(spark, folder, with_clashing_columns):
    dropped_ids = {
        "toxicity": set(TOXIC),
        "exact_dedup": {4},
        "near_dedup": {NEAR_COPY},
        "decontamination": {LEAK},
    }
    docs_df, expected_ids = spark.read.parquet(f"{folder}/documents.parquet"), {
        *CLEAN,
        *TOXIC,
        COPY,
        NEAR_COPY,
        LEAK,
        BLANK,
    }
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, with_clashing_columns(docs_df), folder).write.parquet(
            f"{folder}/{name}"
        )
        docs_df = spark.read.parquet(f"{folder}/{name}")
        assert docs_df.dtypes == make_df(spark, DOCUMENTS, []).dtypes
        if name in dropped_ids:
            expected_ids -= dropped_ids[name]
            assert sorted(doc_id for (doc_id,) in rows_of(docs_df, "doc_id")) == sorted(
                expected_ids
            )

    assert {doc_id for (doc_id,) in rows_of(docs_df, "doc_id")} < expected_ids
    language_counts = dict(rows_of(docs_df.groupBy("lang").count()))
    assert language_counts == pytest.approx(
        {"en": 96, "de": 48, "es": 48, "fr": 48}, abs=15
    )
    assert rows_of(corpus_pipeline.run(spark, folder)) == rows_of(docs_df)


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_handles_edge_case_rows(spark, folder, awkward, stage):
    docs_df = awkward.selectExpr(
        "*", "STRING(NULL) AS lang", "STRING(NULL) AS source", "BIGINT(NULL) AS n_chars"
    )
    dropped_ids = {
        corpus_pipeline.drop_exact_copies: {1, 4},
        corpus_pipeline.drop_near_copies: {5},
        corpus_pipeline.mix_to_weights: {1, 2, 3},
    }
    expected = [
        (doc_id,) for doc_id in range(1, 7) if doc_id not in dropped_ids.get(stage, ())
    ]
    assert rows_of(stage(spark, docs_df, folder), "doc_id") == expected
    assert stage(spark, docs_df.limit(0), folder).isEmpty()
