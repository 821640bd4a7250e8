"""Warehouse models that run on a folder of input tables. Persisted output is written to scratch storage."""

from pyspark.sql import DataFrame, SparkSession

from pricetide.functions.clock import TimestampLike
from pricetide.sources.archive import SECOND_LOAD, Archive
from pricetide.sources.scratch import materialize, scratch_path
from pricetide.sources.tables import Table
from pricetide.warehouse import products
from pricetide.warehouse.facts import get_latest_corrections, build_price_snapshots
from pricetide.warehouse.staging import STAGED_COLUMNS, stage
from pricetide.warehouse.star import LiveStar


def stage_price_events(spark: SparkSession, folder: str) -> DataFrame:
    """Parse all raw events into typed columns and register them as the temporary view ``stg_price_data``."""
    return _register_temp_view(
        _staged(spark, folder).selectExpr(*STAGED_COLUMNS), "stg_price_data"
    )


def dim_product_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Persist and return the distinct combinations of product ID, title, brand, unit and link."""
    table = Table(spark, scratch_path(spark, "product-variants"), products.VARIANTS)
    table.replace(products.product_variants(_staged(spark, folder)))
    return table.read()


def dim_product_current(
    spark: SparkSession, folder: str, second_load: TimestampLike = SECOND_LOAD
) -> DataFrame:
    """Upsert two incremental loads and return the latest record for each product."""
    archive = Archive(spark, folder)
    table = products.CurrentProducts(spark, scratch_path(spark, "current-products"))
    table.absorb(stage(archive.raw_before(second_load)))
    table.absorb(stage(archive.raw_since(second_load)))
    return table.read()


def dim_product_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return every product version with its validity period (SCD2)."""
    return products.build_product_history(_staged(spark, folder))


def _staged(spark: SparkSession, folder: str) -> DataFrame:
    return stage(Archive(spark, folder).raw_events)


def _register_temp_view(df: DataFrame, view_name: str) -> DataFrame:
    df.createOrReplaceTempView(view_name)
    return df.sparkSession.table(view_name)
