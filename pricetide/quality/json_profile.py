"""Profile the keys of the schemaless ``raw_data`` column over time to detect schema drift in the scrapers.

Rows are first aggregated by inferred JSON schema. Later steps scale with the keys present in each schema rather than
the cross product of all keys and schemas, so profiling stays tractable even if a scraper emits dynamic keys.
"""

from pyspark.sql import DataFrame

from pricetide.functions import aliased_columns
from pricetide.functions.clock import month_of
from pricetide.functions.json_values import json_type
from pricetide.operators.joins import skew_aware_join, materialize_unless_small
from pricetide.operators.ordered import total, with_running_aggregates
from pricetide.sources.scratch import materialize


def profile_json_keys(raw: DataFrame) -> DataFrame:
    """Return the event count and first-seen time per ingestion month, top-level key and JSON type (or 'absent')."""
    shapes = with_running_aggregates(
        materialize(_monthly_json_shapes(raw)),
        ["month"],
        ["first_consumed_at", "id"],
        place=total("1"),
    )
    fields = shapes.selectExpr("* EXCEPT (members)", "inline(members)")
    present_keys = fields.groupBy("month", "json_key", "json_type").agg(
        *aliased_columns(
            events="sum(events)", first_consumed_at="min(first_consumed_at)"
        )
    )
    return present_keys.unionByName(_find_absent_keys(shapes, fields))


def _monthly_json_shapes(raw: DataFrame) -> DataFrame:
    """Return one row per month and JSON schema, with ``members`` holding the keys and types from a sample row."""
    grouped = raw.groupBy(
        *aliased_columns(
            month=month_of("consumed_at"),
            shape="schema_of_variant(try_parse_json(raw_data))",
        )
    )
    shapes = grouped.agg(
        *aliased_columns(
            events="count(*)", first_consumed_at="min(consumed_at)", id="min(id)"
        )
    ).drop("shape")
    samples = skew_aware_join(
        raw.selectExpr("id", "raw_data"),
        materialize_unless_small(shapes),
        ["id"],
        spread_by="id",
        how="inner",
    )
    entries_expr = (
        "map_entries(try_cast(try_parse_json(raw_data) AS MAP<STRING, VARIANT>))"
    )
    fields_expr = f"transform({entries_expr}, entry -> struct(entry.key AS json_key, {json_type('entry.value')} AS json_type))"
    return samples.selectExpr("* EXCEPT (raw_data)", f"{fields_expr} AS members")


def _find_absent_keys(shapes: DataFrame, fields: DataFrame) -> DataFrame:
    """Count the events missing each key per month, and find when the key was first absent.

    The first absence is in a month's first schema or right after one containing the key, so only those are checked.
    """
    months = shapes.selectExpr("collect_set(month)").scalar()
    keys = fields.select("json_key").distinct().withColumn("months", months)
    start_positions = keys.selectExpr(
        "explode(months) AS month", "json_key", "0L AS place", "0L AS with_key"
    )
    present_and_next_positions = fields.selectExpr(
        "month",
        "json_key",
        "stack(2, place, events, place + 1, 0L) AS (place, with_key)",
    )
    candidates = start_positions.unionByName(present_and_next_positions).groupBy(
        "month", "json_key", "place"
    )
    first_gaps = (
        candidates.agg(*aliased_columns(with_key="sum(with_key)"))
        .groupBy("month", "json_key")
        .agg(
            *aliased_columns(
                place="min(place) FILTER (WHERE with_key = 0)", with_key="sum(with_key)"
            )
        )
    )
    monthly_counts = shapes.groupBy("month").agg(
        *aliased_columns(in_month="sum(events)")
    )
    timestamped_gaps = first_gaps.join(
        shapes.selectExpr("month", "place", "first_consumed_at"), ["month", "place"]
    )
    return timestamped_gaps.join(monthly_counts, "month").selectExpr(
        "month",
        "json_key",
        "'absent' AS json_type",
        "in_month - with_key AS events",
        "first_consumed_at",
    )
