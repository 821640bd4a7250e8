"""An exact Jaccard similarity join on word sets that avoids an all-pairs comparison.

Similar sets can differ in only a few words, so with words sorted by ascending frequency, their first shared words fall
within a short prefix of both (Wang et al., "Can We Beat the Prefix Filtering?", 2012). Candidate pairs come from joining
on combinations of prefix words. A bitmap filter prunes nearly all false positives (Sandes et al., "Bitmap Filter",
2017), and the remaining candidates are verified exactly.
"""

from fractions import Fraction

from pyspark.sql import DataFrame

from pricetide.functions import aliased_columns
from pricetide.operators.joins import (
    salted_many_to_many_join,
    skew_aware_join,
    materialize_unless_small,
)
from pricetide.sources.scratch import materialize

SIGNATURE_WORDS = 3
# Larger sets use two-word signatures, since they would have too many three-word combinations.
LARGE_SET_THRESHOLD = 40


def find_similar_sets(sets: DataFrame, threshold: float) -> DataFrame:
    """Return all pairs (``left_set``, ``right_set``) from different origins with ``similarity`` of at least ``threshold``.

    ``sets`` has columns ``set_id``, ``origin`` and the non-empty array ``words``. Deduplicate identical sets within
    each origin first, or they will all be joined to each other.
    """
    min_similarity = Fraction(str(threshold))
    if not Fraction(1, 2) < min_similarity <= 1:
        raise ValueError("threshold must be above 0.5 and at most 1")

    sorted_sets = materialize(_sort_words_by_frequency(sets))
    pairs = materialize(_candidates(sorted_sets, min_similarity))
    for side, other_side in (("left", "right"), ("right", "left")):
        words = sorted_sets.selectExpr(
            f"set_id AS {side}_set", f"words AS {side}_words"
        )
        pairs = skew_aware_join(
            pairs, words, [f"{side}_set"], spread_by=f"{other_side}_set"
        )
    overlaps = pairs.selectExpr(
        "left_set",
        "right_set",
        "size(array_intersect(left_words, right_words)) AS shared",
        "size(left_words) + size(right_words) - shared AS either",
    )
    similar_pairs = overlaps.filter(
        f"either - shared <= {_floor_fraction('either', 1 - min_similarity)}"
    )
    return similar_pairs.selectExpr(
        "left_set", "right_set", "shared / either AS similarity"
    )


def _sort_words_by_frequency(sets: DataFrame) -> DataFrame:
    set_words = sets.selectExpr("set_id", "origin", "explode(words) AS word")
    with_counts = skew_aware_join(
        set_words,
        materialize_unless_small(set_words.groupBy("word").count()),
        ["word"],
        spread_by="set_id",
    )
    return with_counts.groupBy("set_id", "origin").agg(
        *aliased_columns(
            words="sort_array(collect_list(struct(count, word))).word",
            mask="bit_or(shiftleft(1L, hash(word)))",
        )
    )


def _candidates(sorted_sets: DataFrame, min_similarity: Fraction) -> DataFrame:
    """Return distinct candidate pairs with the smaller set on the left, which allows a shorter prefix on that side."""
    max_diff_fraction = (1 - min_similarity) / (1 + min_similarity)

    def width_expr(smaller_size: str) -> str:
        min_overlap = (
            f"{smaller_size} - {_floor_fraction(smaller_size, max_diff_fraction)}"
        )
        return f"least({min_overlap}, IF({smaller_size} > {LARGE_SET_THRESHOLD}, 2, {SIGNATURE_WORDS}))"

    candidate_sizes = (
        f"sequence(size - {_floor_fraction('size', 1 - min_similarity)}, size)"
    )
    smaller = _build_signatures(
        sorted_sets, max_diff_fraction, f"array({width_expr('size')})", "left"
    )
    larger = _build_signatures(
        sorted_sets,
        1 - min_similarity,
        f"array_distinct(transform({candidate_sizes}, n -> {width_expr('n')}))",
        "right",
    )
    signature_matches = salted_many_to_many_join(
        larger, materialize(smaller), ["signature"], "right_set", "left_set"
    )
    is_candidate = f"""
        left_origin != right_origin
        AND (left_size < right_size OR left_size = right_size AND left_set < right_set)
        AND bit_count(left_mask ^ right_mask) <= {_floor_fraction("(left_size + right_size)", max_diff_fraction)}"""
    return (
        signature_matches.filter(is_candidate)
        .selectExpr("left_set", "right_set")
        .distinct()
    )


def _build_signatures(
    sorted_sets: DataFrame, max_skip_fraction: Fraction, widths: str, side: str
) -> DataFrame:
    """For each of ``widths``, hash every combination of that many words that skips at most ``max_skip_fraction`` of the set."""
    combinations = sorted_sets.selectExpr("*", "size(words) AS size").selectExpr(
        "*", f"explode({widths}) AS width", "-1 AS pick_0"
    )
    for step in range(SIGNATURE_WORDS):
        next_indices = f"sequence(pick_{step} + 1, least({_floor_fraction('size', max_skip_fraction)}, size - width) + {step})"
        combinations = combinations.selectExpr(
            "*",
            f"explode(IF({step} < width, {next_indices}, array(pick_{step}))) AS pick_{step + 1}",
        )
    selected_words = ", ".join(
        f"words[pick_{step + 1}]" for step in range(SIGNATURE_WORDS)
    )
    metadata_cols = (
        f"{column} AS {side}_{column}" for column in ("origin", "size", "mask")
    )
    return combinations.selectExpr(
        f"xxhash64({selected_words}) AS signature",
        f"set_id AS {side}_set",
        *metadata_cols,
    )


def _floor_fraction(count: str, fraction: Fraction) -> str:
    """Return a SQL expression for ``floor(count * fraction)`` using only integer arithmetic."""
    return f"INT({count} * {fraction.numerator}L DIV {fraction.denominator}L)"
