"""Price analytics queries over a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from pricetide.analytics import discounts, matching, movement, sketches
from pricetide.analytics.content_units import with_price_per_measure
from pricetide.analytics.market_index import price_index
from pricetide.analytics.observations import observations
from pricetide.sources.archive import Archive
from pricetide.sources.scratch import scratch_path
from pricetide.sources.tables import Table
from pricetide.warehouse.products import current_products
from pricetide.warehouse.staging import stage


def price_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the price change events for each product."""
    return movement.changes(_read_observations(spark, folder))


def price_direction(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each product's price trend as rising, falling or flat."""
    return movement.fit_price_trends(_read_observations(spark, folder))


def current_price_vs_floor(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each product's latest price with its monthly and all-time minimums."""
    return movement.compare_latest_to_min_prices(_read_observations(spark, folder))


def price_per_content_unit(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the price per piece, millilitre or gram where the title specifies a size."""
    prices_df = with_price_per_measure(stage(Archive(spark, folder).raw_events))
    return prices_df.selectExpr(
        "event_id AS id",
        "product_id",
        "sale_price",
        "pack_quantity",
        "measure",
        "amount",
        "price_per_measure",
    )


def daily_price_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Return a price for each product and day, forward-filling days without a scrape."""
    return movement.forward_fill_daily_prices(_read_observations(spark, folder))


def price_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Find price outliers relative to each product's recent history."""
    return movement.detect_anomalies(_read_observations(spark, folder))


def waiting_gain(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the saving from waiting up to a week, for each product and day."""
    return movement.compute_waiting_savings(_read_observations(spark, folder))


def flash_sale_lift(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate discounts from the usual price by hour, inside and outside flash-sale windows."""
    return discounts.discounts_by_hour(_read_observations(spark, folder))


def campaign_day_discounts(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each brand's discounts on campaign days and ordinary days."""
    return discounts.discounts_by_day_kind(_read_observations(spark, folder))


def best_hours_to_buy(spark: SparkSession, folder: str) -> DataFrame:
    """Return the three hours of the day in which each product most often hits its monthly low."""
    return discounts.rank_cheapest_hours(_read_observations(spark, folder))


def discount_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's discount episodes with their start time, end time and lowest price."""
    return discounts.find_discount_episodes(_read_observations(spark, folder))


def platform_undercuts(spark: SparkSession, folder: str) -> DataFrame:
    """Find days on which an item was at least 20% cheaper on another marketplace."""
    return matching.find_undercuts(
        _read_observations(spark, folder), Archive(spark, folder).marketplaces
    )


def similar_listing_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of listings on different hosts with near-duplicate titles."""
    return matching.find_similar_listings(
        current_products(stage(Archive(spark, folder).raw_events))
    )


def listing_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group product ids that refer to the same relisted or cross-listed item."""
    return matching.resolve_identity_groups(Archive(spark, folder).raw_events)


def market_price_index(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the daily market price index."""
    return price_index(_read_observations(spark, folder))


def approx_products_seen(spark: SparkSession, folder: str) -> DataFrame:
    """Store a sketch per day and host, then use them to estimate daily and monthly distinct product counts."""
    sketch_table = Table(
        spark, scratch_path(spark, "product-sketches"), sketches.DAILY_SKETCH_SCHEMA
    )
    sketch_table.replace(
        sketches.build_daily_product_sketches(stage(Archive(spark, folder).raw_events))
    )
    return sketches.products_seen(sketch_table.read())


def approx_unit_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentile unit prices per brand and month."""
    return sketches.compute_unit_price_percentiles(
        stage(Archive(spark, folder).raw_events)
    )


def approx_most_seen_products(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate which listings appear most frequently in search results."""
    return sketches.find_frequent_products(Archive(spark, folder).raw_events)


def _read_observations(spark: SparkSession, folder: str) -> DataFrame:
    return observations(Archive(spark, folder).raw_events)
