"""Helpers for building and inspecting small test DataFrames."""

from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pricetide import schemas
from tests.odd_rows import as_json


def make_raw_event(
    id,
    product="p",
    price=100,
    scraped="2026-03-10 10:00",
    landed=None,
    batch="b",
    name="title",
    **details
):
    scraped_at = scraped and datetime.fromisoformat(scraped)
    consumed_at = datetime.fromisoformat(landed or scraped or "2026-03-10")
    return id, batch, as_json(**details), product, name, price, scraped_at, consumed_at


def make_raw_df(spark: SparkSession, *events: tuple) -> DataFrame:
    return make_df(spark, schemas.RAW_EVENTS, events)


def make_df(spark: SparkSession, schema_ddl: str, rows) -> DataFrame:
    """Create a DataFrame via Arrow so that reading it does not start Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema)


def evaluate_expression(
    spark: SparkSession, expr: str, column_ddl: str, values
) -> list:
    """Evaluate a SQL expression for each value of a single column, declared in DDL such as ``title STRING``."""
    return [
        row[0]
        for row in make_df(spark, column_ddl, [(value,) for value in values])
        .selectExpr(expr)
        .collect()
    ]


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    return sorted(
        (tuple(row) for row in df.selectExpr(*columns or ["*"]).collect()), key=repr
    )
