"""Queries that run the corpus operators with production settings on a folder of tables.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic), ``benchmark``
(item_id, text), ``pages`` (page_id, url, html) and ``conversations`` (conv_id, turn, role, text). Texts and spans are
reported as counts and digests so that runs can be compared.
"""

from pyspark.sql import DataFrame, SparkSession

from pricetide.functions import aliased_columns, quoted
from pricetide.llm.chat import TURNS_PER_PART, format_conversations, parse_conversations
from pricetide.llm.corpus import read_table, texts
from pricetide.llm.decontamination import detect_contamination
from pricetide.llm.domains import DomainModel, train_domain_model
from pricetide.llm.exact_dedup import find_exact_duplicates, text_digests
from pricetide.llm.lm_scoring import score_documents, train_language_model
from pricetide.llm.mixing import compute_mixing_rates
from pricetide.llm.near_dedup import find_near_duplicates
from pricetide.llm.pii import detect_pii, label_by_patterns, train_tagger
from pricetide.llm.pii_patterns import PII_KINDS
from pricetide.llm.substring_dedup import remove_duplicate_substrings
from pricetide.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from pricetide.llm.url_rules import apply_url_rules
from pricetide.operators.joins import skew_aware_join, materialize_unless_small

# Each rule is (host, path, verdict).
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)
# Target share of tokens for each language in the data mixture.
LANGUAGE_WEIGHTS = {"en": 0.4, "de": 0.2, "es": 0.2, "fr": 0.2}
REJECTED_CATEGORIES = ("toxic",)
IS_HELD_OUT = "crc32(STRING(doc_id)) % 10 = 0"


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Count and locate e-mail addresses, IP addresses, card and phone numbers in every document."""
    docs = read_table(spark, folder, "documents")
    detections = detect_pii(docs, train_tagger(label_by_patterns(docs)))

    def serialize_spans(spans: str) -> str:
        kind_order = (
            f"array_position(array({', '.join(map(quoted, PII_KINDS))}), span.kind)"
        )
        entry = f"struct({kind_order}, span.start, concat_ws(':', span.kind, span.start, span.end) AS text)"
        return f"array_join(sort_array(transform({spans}, span -> {entry})).text, ',')"

    counts = {
        f"n_{kind}": f"BIGINT(size(filter(pattern_spans, span -> span.kind = '{kind}')))"
        for kind in PII_KINDS
    }
    digest = f"sha2({serialize_spans('pattern_spans')}, 256)"
    spans = serialize_spans("pattern_spans || tagged_spans")
    return detections.select(
        "doc_id", *aliased_columns(**counts, base_sha256=digest, spans=spans)
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-word sequences that appear in an earlier document, and summarize the remaining text."""
    deduplicated = remove_duplicate_substrings(
        read_table(spark, folder, "documents"), window=50
    )
    return deduplicated.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256"
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that share at least 80% of their word bigrams, and keep the first of each group."""
    return find_near_duplicates(
        read_table(spark, folder, "documents"), shingle_words=2, threshold=0.8
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every crawled page using the longest rule that matches its URL."""
    values_sql = ", ".join(f"({', '.join(map(quoted, rule))})" for rule in URL_RULES)
    rules = spark.sql(
        f"SELECT * FROM VALUES {values_sql} AS rules(host, path, verdict)"
    )
    return apply_url_rules(read_table(spark, folder, "pages"), rules)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict low quality and then toxicity for every document, and reject the toxic ones."""
    docs = read_table(spark, folder, "documents")
    return score_toxicity(
        docs,
        fit_toxicity_model(docs, read_table(spark, folder, "labels")),
        REJECTED_CATEGORIES,
    )


def fit_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train a classifier chain (low quality, then toxicity) on the labelled subset of ``docs``."""
    category_labels = labels.selectExpr("doc_id", "1 - quality AS low_quality", "toxic")
    return train_toxicity(docs, category_labels, ["low_quality", "toxic"])


def language_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Compute sampling rates that meet the target language weights, using a classifier fitted on labelled documents."""
    docs = read_table(spark, folder, "documents")
    return compute_mixing_rates(
        docs,
        fit_language_classifier(docs, read_table(spark, folder, "labels")),
        LANGUAGE_WEIGHTS,
    )


def fit_language_classifier(docs: DataFrame, labels: DataFrame) -> DomainModel:
    """Train a domain classifier on the labelled subset of ``docs``, using ``lang`` as the domain."""
    labelled = docs.selectExpr("doc_id", "lang AS domain").join(
        labels.select("doc_id"), "doc_id", "left_semi"
    )
    return train_domain_model(docs, labelled, list(LANGUAGE_WEIGHTS))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a language model trained on a 90% split of the corpus."""
    docs = read_table(spark, folder, "documents")
    model = train_language_model(docs.filter(f"NOT ({IS_HELD_OUT})"))
    return score_documents(docs, model).selectExpr(
        "doc_id",
        f"{IS_HELD_OUT} AS held_out",
        "n_tokens",
        "n_known",
        f"{model.tokens}L AS train_tokens",
        "base_score",
        "score",
        "perplexity",
    )


def benchmark_leaks(
    spark: SparkSession, folder: str, docs: DataFrame | None = None
) -> DataFrame:
    """Report which benchmark items each document contains."""
    docs = read_table(spark, folder, "documents") if docs is None else docs
    return detect_contamination(docs, read_table(spark, folder, "benchmark"))


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents with identical text, and keep the last of each group."""
    docs = read_table(spark, folder, "documents")
    return find_exact_duplicates(docs).join(text_digests(texts(docs)), "doc_id")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, parse them back from the text and loss mask, and report counts and digests for each."""
    serialized_turns = r"array_join(transform(turns, turn -> turn.role || '\n' || turn.text || '\n'), '')"
    counts = {
        "n_turns": "BIGINT(size(turns))",
        "formatted_chars": "BIGINT(length(formatted))",
    }
    multipart_ids = materialize_unless_small(
        turns.filter(f"turn >= {TURNS_PER_PART}").select("conv_id").distinct()
    )

    def round_trip_parts(how: str) -> DataFrame:
        formatted = format_conversations(
            skew_aware_join(
                turns, multipart_ids, ["conv_id"], "turn", how, nulls_match=True
            )
        )
        return parse_conversations(formatted).select(
            "conv_id",
            "part",
            "loss_text",
            *aliased_columns(listed=serialized_turns, **counts),
        )

    # A digest needs the full text in one row, but only multipart conversations have to be reassembled.
    sorted_parts = "sort_array(collect_list(struct(part, listed, loss_text)))"
    concat_exprs = {
        column: f"array_join({sorted_parts}.{column}, '')"
        for column in ("listed", "loss_text")
    }
    reassembled = (
        round_trip_parts("left_semi")
        .groupBy("conv_id")
        .agg(
            *aliased_columns(
                **concat_exprs, **{name: f"sum({name})" for name in counts}
            )
        )
    )
    return reassembled.unionByName(
        round_trip_parts("left_anti").drop("part")
    ).selectExpr(
        "conv_id",
        "n_turns",
        "sha2(listed, 256) AS turns_sha256",
        "BIGINT(length(loss_text)) AS loss_chars",
        "sha2(loss_text, 256) AS loss_sha256",
        "formatted_chars",
    )
