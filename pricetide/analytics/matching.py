"""Entity resolution: match listings of the same item so that their prices can be compared."""

from pyspark.sql import DataFrame

from pricetide.functions import eval_each_once, aliased_columns, once
from pricetide.functions.listings import item_name, link_host, title_words
from pricetide.functions.prices import at_most_percent
from pricetide.operators.components import find_component_roots
from pricetide.operators.joins import skew_aware_join, materialize_unless_small
from pricetide.operators.similarity import find_similar_sets
from pricetide.sources.scratch import materialize
from pricetide.warehouse.staging import with_details

TITLE_SIMILARITY_THRESHOLD = 0.8
UNDERCUT_PERCENT = 80


def find_undercuts(
    observations_df: DataFrame,
    marketplaces_df: DataFrame,
    percent: int = UNDERCUT_PERCENT,
) -> DataFrame:
    """Find days on which a competitor sold an item with the same title at ``percent`` of a platform's price or less."""
    with_host_df = with_details(observations_df).selectExpr(
        "*", f"{once(link_host('product_link'))} AS host"
    )
    offers_df = with_host_df.groupBy("product_name", "date_day", "host").agg(
        *aliased_columns(price="min(sale_price)")
    )
    platform_offers_df = skew_aware_join(
        offers_df, marketplaces_df, ["host"], spread_by="product_name"
    ).filter("platform_name IS NOT NULL")
    items_df = platform_offers_df.selectExpr(
        "*", f"{once(item_name('product_name'))} AS item_name"
    ).filter("item_name IS NOT NULL")
    prices_df = items_df.groupBy("item_name", "date_day", "platform_name").agg(
        *aliased_columns(price="min(price)")
    )
    cheapest_expr = (
        "min(struct(price, platform_name)) OVER (PARTITION BY item_name, date_day)"
    )
    comparison_df = prices_df.selectExpr("*", f"{cheapest_expr} AS rival")
    undercuts_df = comparison_df.filter(
        f"rival.price < price AND {at_most_percent('rival.price', percent, of='price')}"
    )
    return undercuts_df.selectExpr(
        "* EXCEPT (rival)",
        "rival.platform_name AS rival_platform",
        "rival.price AS rival_price",
    )


def find_similar_listings(
    products_df: DataFrame, threshold: float = TITLE_SIMILARITY_THRESHOLD
) -> DataFrame:
    """Find all pairs of current products on different hosts whose title word similarity is at least ``threshold``.

    Listings with the same word set and host are deduplicated for matching, then expanded again in the result.
    """
    features_expr = eval_each_once(
        f"{link_host('product_link')} AS origin",
        f"{title_words('product_name')} AS words",
    )
    listings_df = products_df.selectExpr("product_key", features_expr)
    listings_df = listings_df.filter(
        "product_key != '' AND origin IS NOT NULL AND size(words) > 0"
    )
    listings_df = materialize(
        listings_df.selectExpr(
            "*", "unhex(md5(concat_ws('/', origin, words))) AS set_id"
        )
    )

    def select_set_members(side: str) -> DataFrame:
        return listings_df.selectExpr(
            f"set_id AS {side}_set", f"product_key AS {side}_key"
        )

    # One pair of sets can fan out to many pairs of listings, so repartition before the second join to avoid skew.
    num_partitions = int(
        products_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    pairs_df = materialize(
        find_similar_sets(listings_df.drop("product_key").distinct(), threshold)
    )
    pairs_df = skew_aware_join(
        pairs_df,
        select_set_members("left"),
        ["left_set"],
        spread_by="right_set",
        how="inner",
    )
    pairs_df = skew_aware_join(
        pairs_df.repartition(num_partitions, "left_key"),
        select_set_members("right"),
        ["right_set"],
        "left_key",
        how="inner",
    )
    return pairs_df.selectExpr(
        "least(left_key, right_key) AS left_id",
        "greatest(left_key, right_key) AS right_id",
        "similarity",
    )


def resolve_identity_groups(raw_df: DataFrame) -> DataFrame:
    """Return the smallest id and the size of each product's connected component, linked by shared titles and URLs."""
    details_df = with_details(raw_df.filter("product_id != ''"))
    listings_df = details_df.selectExpr(
        "product_id", "product_name", "product_link"
    ).distinct()
    link_expr = (
        "IF(product_link = '' OR endswith(product_link, '/'), NULL, product_link)"
    )
    match_key_expr = f"explode(array(concat('title ', {item_name('product_name')}), concat('link ', {link_expr}))) AS trait"
    match_keys_df = materialize(listings_df.selectExpr("product_id", match_key_expr))

    # Linking each product to the smallest id with the same match key gives the same components as linking all pairs.
    valid_keys_df = match_keys_df.filter("trait IS NOT NULL")
    id_bounds_df = valid_keys_df.groupBy("trait").agg(
        *aliased_columns(first_id="min(product_id)", last_id="max(product_id)")
    )
    shared_keys_df = materialize_unless_small(id_bounds_df.filter("first_id < last_id"))
    edges_df = skew_aware_join(
        valid_keys_df, shared_keys_df, ["trait"], spread_by="product_id", how="inner"
    )
    roots_df = find_component_roots(edges_df, "product_id", "first_id").selectExpr(
        "node AS product_id", "root"
    )

    products_df = (
        match_keys_df.select("product_id")
        .distinct()
        .join(roots_df, "product_id", "left")
    )
    members_df = products_df.selectExpr(
        "product_id", "coalesce(root, product_id) AS group_id"
    )
    group_counts_df = roots_df.groupBy(*aliased_columns(group_id="root")).agg(
        *aliased_columns(others="count(*)")
    )
    joined_df = skew_aware_join(
        members_df,
        materialize_unless_small(group_counts_df),
        ["group_id"],
        spread_by="product_id",
    )
    return joined_df.selectExpr(
        "product_id", "group_id", "coalesce(others, 0) + 1 AS group_size"
    )
