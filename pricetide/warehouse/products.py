"""Product dimensions that track changes to title, brand, unit and link: current (SCD1), variants and history (SCD2)."""

from pyspark.sql import DataFrame, SparkSession

from pricetide.functions import aliased_columns
from pricetide.operators.joins import prefilter_by_bitmap
from pricetide.operators.ordered import previous_row, total, with_running_aggregates
from pricetide.sources.partitions import partition_by_hash
from pricetide.sources.scratch import materialize
from pricetide.sources.tables import KeyedTable
from pricetide.warehouse.staging import with_details

ATTRIBUTES = ("product_name", "brand", "unit", "product_link")
VARIANTS = "product_key STRING, product_name STRING, brand STRING, unit STRING, product_link STRING"
CURRENT_PRODUCTS = f"{VARIANTS}, source_id BIGINT, first_seen_at TIMESTAMP_NTZ, last_seen_at TIMESTAMP_NTZ"

_RECENCY_RANK_EXPRS = (
    "* EXCEPT (first_seen_at)",
    "min(first_seen_at) OVER (PARTITION BY product_key) AS first_seen_at",
    "row_number() OVER (PARTITION BY product_key ORDER BY last_seen_at DESC, source_id DESC) AS _age",
)
# SQL template for the catalog view over ``CurrentProducts``.
CURRENT_PRODUCTS_VIEW = f"""
    SELECT product_key, {", ".join(ATTRIBUTES)}, source_id, first_seen_at, last_seen_at
    FROM (SELECT {", ".join(_RECENCY_RANK_EXPRS)} FROM {{stored}}) WHERE _age = 1
"""


def product_variants(staged_df: DataFrame) -> DataFrame:
    """Return the distinct combinations of product ID and attributes. A product that changed has multiple rows."""
    return staged_df.selectExpr("product_id AS product_key", *ATTRIBUTES).distinct()


def current_products(staged_df: DataFrame) -> DataFrame:
    """Return the latest record per product. Events are selected on narrow columns, so only the latest are parsed."""
    aggs = aliased_columns(
        event_id="max_by(event_id, struct(scraped_at, event_id))",
        first_seen_at="min(scraped_at)",
    )
    latest_df = materialize(
        staged_df.filter("product_id IS NOT NULL")
        .groupBy("product_id")
        .agg(*aggs)
        .drop("product_id")
    )
    events_df = staged_df.select(
        "event_id", "product_id", "product_name", "raw_data", "scraped_at"
    )
    return with_details(
        prefilter_by_bitmap(events_df, latest_df, "event_id").join(
            latest_df, "event_id"
        )
    ).selectExpr(
        "product_id AS product_key",
        *ATTRIBUTES,
        "event_id AS source_id",
        "first_seen_at",
        "scraped_at AS last_seen_at",
    )


class CurrentProducts(KeyedTable):
    """Keyed table that persists the output of ``current_products``."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark,
            path,
            CURRENT_PRODUCTS,
            ["product_key"],
            partition_by_hash(spark, "product_key"),
        )

    def absorb(self, staged_df: DataFrame) -> None:
        """Upsert products, keeping the latest scrape so that late or replayed events never overwrite newer data."""
        self.upsert(current_products(staged_df))

    def _settled(self, stored_df: DataFrame) -> DataFrame:
        return (
            stored_df.selectExpr(*_RECENCY_RANK_EXPRS)
            .filter("_age = 1")
            .select(stored_df.columns)
        )


def build_product_history(staged_df: DataFrame) -> DataFrame:
    """Build the SCD2 history: one row per run of scrapes with unchanged attributes, valid until the next version."""
    valid_df = staged_df.filter("product_id IS NOT NULL AND scraped_at IS NOT NULL")
    scrapes_df = valid_df.selectExpr(
        "product_id AS product_key",
        "scraped_at",
        "event_id",
        f"struct({', '.join(ATTRIBUTES)}) AS shown",
    )
    is_new_version = "INT(before.shown IS DISTINCT FROM shown)"
    running_df = with_running_aggregates(
        scrapes_df,
        ["product_key"],
        ["scraped_at", "event_id"],
        before=previous_row("scraped_at", "event_id", "shown"),
        starts_before=total(is_new_version),
    )
    # A scrape that starts a new version is also assigned to the previous version, to set its valid_to.
    numbered_df = running_df.selectExpr("*", f"starts_before + {is_new_version} AS own")
    exploded_df = numbered_df.selectExpr(
        "product_key",
        "scraped_at",
        "own",
        "IF(own > starts_before, shown, NULL) AS shown",
        "explode(sequence(INT(greatest(starts_before, 1)), INT(own))) AS version",
    )
    versions_df = exploded_df.groupBy("product_key", "version").agg(
        *aliased_columns(
            shown="max(shown) FILTER (WHERE own = version)",
            valid_from="min(scraped_at)",
            valid_to="max(scraped_at) FILTER (WHERE own > version)",
            events="count_if(own = version)",
        )
    )
    return versions_df.selectExpr(
        "product_key", "version", "shown.*", "valid_from", "valid_to", "events"
    )
