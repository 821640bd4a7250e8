"""Parse marketplace keyword search responses into product rows."""

from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession

from pricetide.functions import aliased_columns
from pricetide.functions.json_values import (
    json_type,
    json_object_schema,
    default_if_absent,
    json_value_text,
    with_parsed_json,
)
from pricetide.functions.listings import NO_BRAND, pack_quantity, match_pack_rule
from pricetide.operators.joins import skew_aware_join
from pricetide.sources.partitions import Partitioning
from pricetide.sources.tables import Table

OUTCOMES = ("failed", "unreadable", "no_results", "with_results")
TOP_RESULTS = 5
SEARCH_RESULTS_SCHEMA = (
    "response_id BIGINT, position INT, keyword STRING, platform_name STRING, problem STRING, product_id STRING, "
    "product_name STRING, brand STRING, sale_price INT, product_link STRING"
)


@dataclass(frozen=True)
class ResponseLayout:
    """The JSON keys a search API uses for its results array and for the fields of each result."""

    results: str = "data"
    id: str = "id"
    name: str = "name"
    brand: str = "brand_name"
    price: str = "price"
    path: str = "url_path"

    @property
    def schema(self) -> str:
        results_key, *item_keys = astuple(self)
        return f"STRUCT<`{results_key}`: ARRAY<{json_object_schema(*item_keys)}>>"


DEFAULT_LAYOUT = ResponseLayout()


def parse_responses(
    responses_df: DataFrame, layout: ResponseLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Add ``outcome`` (one of ``OUTCOMES``) and the parsed ``results`` array, with non-object elements set to null."""
    parsed_df = with_parsed_json(
        responses_df, "answer", "IF(http_status = 200, body, NULL)", layout.schema
    )
    results = f"answer.`{layout.results}`"
    outcome = f"""
        CASE WHEN http_status IS DISTINCT FROM 200 THEN 'failed'
             WHEN answer IS NULL THEN 'unreadable'
             WHEN array_size({results}) > 0 THEN 'with_results'
             ELSE 'no_results' END"""
    return parsed_df.selectExpr(
        "* EXCEPT (answer)", f"{outcome} AS outcome", f"{results} AS results"
    )


def parse_result_items(
    responses_df: DataFrame,
    first: int | None = None,
    layout: ResponseLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Explode each distinct response into up to ``first`` result rows, or one with a null ``position`` if it has none.

    ``problem`` holds the item's validation error, and ``spoiled`` flags responses with any invalid item. Defaults
    apply only to missing keys. ``sale_price`` is truncated to an integer, or null if it overflows 64 bits.
    """

    def item_field(key: str) -> str:
        return f"item.`{key}`"

    def item_field_text(key: str, default: str) -> str:
        path = f"concat('$.{layout.results}[', index, '].{key}')"
        return default_if_absent(
            item_field(key), json_value_text(item_field(key), "body", path), default
        )

    validation_error = f"""
        CASE WHEN item IS NULL THEN 'not_object'
             WHEN {json_type(item_field(layout.name))} != 'string' THEN 'bad_name'
             WHEN {json_type(item_field(layout.price))} != 'number' THEN 'bad_price' END"""
    top_results = "results" if first is None else f"slice(results, 1, {first:d})"
    parsed_df = parse_responses(responses_df, layout)
    validated_df = parsed_df.selectExpr(
        "*",
        f"coalesce(exists(results, item -> {validation_error} IS NOT NULL), false) AS spoiled",
    )
    items_df = validated_df.selectExpr(
        "*", f"posexplode_outer({top_results}) AS (index, item)"
    ).selectExpr(
        "* EXCEPT (body, results, index, item)",
        "index + 1 AS position",
        f"{validation_error} AS problem",
        f"{item_field_text(layout.id, '')} AS product_id",
        f"IF({item_field(layout.name)} IS NULL, '', STRING({item_field(layout.name)})) AS product_name",
        f"{item_field_text(layout.brand, NO_BRAND)} AS brand",
        f"IF({item_field(layout.price)} IS NULL, 0, try_cast({item_field(layout.price)} AS BIGINT)) AS sale_price",
        f"try_cast({item_field(layout.price)} AS DOUBLE) AS listed_price",
        f"concat('https://', host, '/', {item_field_text(layout.path, '')}) AS product_link",
    )
    # A response may be archived twice. Deduplicate after parsing, since parsed rows are much smaller than the body.
    return items_df.distinct()


def normalize_results(
    responses_df: DataFrame,
    marketplaces_df: DataFrame,
    first: int = TOP_RESULTS,
    layout: ResponseLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Return the top results of each search with their platform.

    Invalid items keep their position and ``problem``, but their product columns are null.
    """
    enriched_df = skew_aware_join(
        responses_df, marketplaces_df, ["host"], spread_by="response_id"
    )
    items_df = parse_result_items(enriched_df, first, layout).filter(
        "position IS NOT NULL"
    )
    validated_df = items_df.selectExpr(
        "* EXCEPT (problem, sale_price)",
        "try_cast(sale_price AS INT) AS sale_price",
        "coalesce(problem, IF(try_cast(sale_price AS INT) IS NULL, 'bad_price', NULL)) AS problem",
    )
    product_cols = ("product_id", "product_name", "brand", "sale_price", "product_link")
    return validated_df.selectExpr(
        "response_id",
        "position",
        "keyword",
        "platform_name",
        "problem",
        *(
            f"IF(problem IS NULL, {column}, NULL) AS {column}"
            for column in product_cols
        ),
    )


class SearchResults(Table):
    """Output table for ``normalize_results``. Invalid items go to a quarantine partition, which ``usable`` prunes."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark,
            path,
            SEARCH_RESULTS_SCHEMA,
            [Partitioning("quarantined", "INT(problem IS NOT NULL)")],
        )

    def usable(self) -> DataFrame:
        return self.read(lambda quarantined: quarantined == 0)

    def quarantined(self) -> DataFrame:
        return self.read(lambda quarantined: quarantined == 1)


def compute_search_yield(
    responses_df: DataFrame, layout: ResponseLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Count searches by outcome and total their results for each host and keyword."""
    parsed_df = parse_responses(responses_df, layout).selectExpr(
        "*", "array_size(results) AS found"
    )
    searches_df = parsed_df.selectExpr(
        "response_id", "host", "keyword", "fetched_at", "outcome", "found"
    ).distinct()
    return searches_df.groupBy("host", "keyword").agg(
        *aliased_columns(
            responses="count(*)",
            **{outcome: f"count_if(outcome = '{outcome}')" for outcome in OUTCOMES},
            results="coalesce(sum(found), 0)",
            last_success_at="max(fetched_at) FILTER (WHERE outcome = 'with_results')",
        )
    )


def extract_pack_sizes(
    responses_df: DataFrame, layout: ResponseLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return each distinct title in the search results with its parsed pack size and the matching rule."""
    names_df = parse_responses(responses_df, layout).selectExpr(
        f"explode(results.`{layout.name}`) AS name"
    )
    titles_df = (
        names_df.filter(f"{json_type('name')} = 'string'")
        .selectExpr("STRING(name) AS product_name")
        .distinct()
    )
    return titles_df.selectExpr(
        "product_name",
        f"{match_pack_rule('product_name')} AS rule",
        f"{pack_quantity('product_name')} AS pack_quantity",
    )
