"""Build a training mixture from raw documents: filter toxicity, deduplicate, decontaminate and balance languages.

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER

Each stage takes the session, the previous stage's output, and the data folder containing the labels and the
benchmark. It returns documents with exactly ``COLUMNS``. Rows without an id are dropped, and the rest are deduplicated
by id. Null text is treated as empty, other nulls are passed through, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from pricetide.llm import queries
from pricetide.llm.corpus import deduplicate_by_id, read_table
from pricetide.llm.exact_dedup import find_exact_duplicates
from pricetide.llm.mixing import build_mixture
from pricetide.llm.near_dedup import find_near_duplicates
from pricetide.llm.toxicity import filter_non_toxic
from pricetide.sources.scratch import materialize, scratch_path, step_scratch

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier chain trained on the labelled subset of ``docs``."""
    model = queries.fit_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    return filter_non_toxic(docs.select(*COLUMNS), model, queries.REJECTED_CATEGORIES)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the largest id."""
    return _exclude_documents(docs, find_exact_duplicates(docs).filter("NOT kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates that share at least 80% of their five-word shingles; keep each cluster's smallest id."""
    return _exclude_documents(
        docs,
        find_near_duplicates(docs, shingle_words=5, threshold=0.8).filter("NOT kept"),
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return _exclude_documents(
        docs, queries.benchmark_leaks(spark, sf_dir, docs).filter("contaminated")
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so that each language reaches its target share of tokens."""
    model = queries.fit_language_classifier(docs, read_table(spark, sf_dir, "labels"))
    return build_mixture(docs.select(*COLUMNS), model, queries.LANGUAGE_WEIGHTS)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents. Each result is written to scratch space and read by the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        with step_scratch(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


def _exclude_documents(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Deduplicate by id and anti-join the excluded ids, materialized so Spark can decide whether to broadcast them."""
    return deduplicate_by_id(docs.select(*COLUMNS)).join(
        materialize(excluded_df.select("doc_id")), "doc_id", "left_anti"
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument("data", help="the folder with documents, labels and benchmark")
    parser.add_argument("output", help="a new folder for the mixture")
    arguments = parser.parse_args()
    run(SparkSession.builder.getOrCreate(), arguments.data).write.parquet(
        arguments.output
    )
