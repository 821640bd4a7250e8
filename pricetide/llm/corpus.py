"""Shared DataFrame helpers for deduplicating by id, sampling labelled rows and looking up document text."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from pricetide.functions import aliased_columns
from pricetide.operators.joins import prefilter_by_bitmap
from pricetide.sources.scratch import materialize


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def ascii_lower(expr: str) -> str:
    """Return a SQL expression that lowercases only the ASCII letters in ``expr``."""
    return f"translate({expr}, '{ascii_uppercase}', '{ascii_lowercase}')"


def deduplicate_by_id(docs_df: DataFrame) -> DataFrame:
    """Return one row per non-null ``doc_id``. Texts are shuffled only if there are duplicate ids."""
    valid_df = docs_df.filter("doc_id IS NOT NULL")
    if valid_df.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return valid_df
    return (
        valid_df.groupBy("doc_id")
        .agg(*aliased_columns(row="max_by(struct(*), coalesce(text, ''))"))
        .select("row.*")
    )


def texts(docs_df: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, deduplicated by id. Null ids are dropped and null texts become empty."""
    return deduplicate_by_id(
        docs_df.selectExpr(
            "BIGINT(doc_id) AS doc_id", "coalesce(STRING(text), '') AS text"
        )
    )


def sample_labelled_documents(
    corpus_df: DataFrame, labels_df: DataFrame, limit: int
) -> DataFrame:
    """Return up to ``limit`` documents joined to their labels, sampled deterministically by a hash of the id."""
    matched_labels_df = materialize(
        labels_df.join(corpus_df.select("doc_id"), "doc_id", "left_semi")
    )
    return corpus_df.join(
        broadcast(sample_by_hash(matched_labels_df, "doc_id", limit)), "doc_id"
    )


def sample_by_hash(df: DataFrame, key: str, limit: int) -> DataFrame:
    """Return the ``limit`` rows with the smallest hash of ``key``, prefiltering to about twice as many before sorting."""
    normalized_hash = F.expr(f"pmod(xxhash64({key}, 'sample'), {2**52}) / {2**52}")
    return (
        df.filter(normalized_hash < (2 * limit + 100) / max(df.count(), 1))
        .orderBy(normalized_hash, key)
        .limit(limit)
    )


def with_text(subset_df: DataFrame, corpus_df: DataFrame) -> DataFrame:
    """Join ``text`` onto a small subset of documents, prefiltering the corpus to avoid shuffling the rest."""
    return subset_df.join(prefilter_by_bitmap(corpus_df, subset_df, "doc_id"), "doc_id")
