"""The date and minute-of-day dimensions. Both are bounded in size, so they are safe to broadcast in joins."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pricetide.functions import clock

FIRST_DAY = date(2024, 1, 1)
LAST_DAY = date(2026, 12, 31)
MAX_DAYS = 100_000

DATES = "date_key INT, date_day DATE, year INT, month INT, day INT, day_name STRING, is_weekend BOOLEAN"
MINUTES = "time_key INT, hour_24 INT, minute_val INT, time_slot STRING, is_flash_sale_frame BOOLEAN"


def build_date_dimension(
    spark: SparkSession, start_date: date = FIRST_DAY, end_date: date = LAST_DAY
) -> DataFrame:
    """Return one row per day from ``start_date`` to ``end_date``, inclusive."""
    num_days = (end_date - start_date).days + 1
    if not 1 <= num_days <= MAX_DAYS:
        raise ValueError(
            f"the date dimension must have 1 to {MAX_DAYS} days, not {num_days}"
        )
    day_offsets = spark.range(0, num_days, numPartitions=1)
    return day_offsets.selectExpr(
        f"DATE '{start_date}' + INT(id) AS date_day"
    ).selectExpr(
        f"{clock.date_key('date_day')} AS date_key",
        "date_day",
        "year(date_day) AS year",
        "month(date_day) AS month",
        "day(date_day) AS day",
        f"{clock.day_name('date_day')} AS day_name",
        f"{clock.is_weekend('date_day')} AS is_weekend",
    )


def build_minute_dimension(spark: SparkSession) -> DataFrame:
    """Return one row per minute of the day."""
    minute_offsets = spark.range(0, 24 * 60, numPartitions=1)
    return minute_offsets.selectExpr(
        f"{clock.timestamp_literal(FIRST_DAY)} + make_dt_interval(0, 0, INT(id)) AS moment"
    ).selectExpr(
        f"{clock.time_key('moment')} AS time_key",
        "hour(moment) AS hour_24",
        "minute(moment) AS minute_val",
        f"{clock.time_slot('moment')} AS time_slot",
        f"{clock.is_flash_sale_frame('moment')} AS is_flash_sale_frame",
    )
