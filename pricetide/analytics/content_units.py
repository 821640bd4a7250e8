"""Prices per piece, millilitre or gram, so that packs with different contents can be compared."""

from pyspark.sql import DataFrame

from pricetide.functions import once

# Unit conversion factors by measure. If a title matches several measures, the first one listed here takes precedence.
UNIT_CONVERSIONS = {
    "piece": {"miếng": 1, "tờ": 1},
    "ml": {"ml": 1, "lít": 1000},
    "g": {"g": 1, "kg": 1000},
}

_SIZE_PATTERN = r"(?<![0-9.,])([0-9]{{1,6}}(?:[.,][0-9]{{1,2}})?) *({units})(?!\p{{L}})"
# Spark has no built-in Unicode NFC normalization, so call the ICU library that ships with it.
_NORMALIZED_TITLE = "java_method('com.ibm.icu.text.Normalizer', 'compose', coalesce(product_name, ''), false)"


def with_price_per_measure(staged_df: DataFrame) -> DataFrame:
    """Add the per-item ``measure`` and ``amount``, parsed from the first match in the title, and ``price_per_measure``.

    The price is null unless the sale price, the pack size and the amount are all positive.
    """
    normalized_df = staged_df.selectExpr("*", f"lower({_NORMALIZED_TITLE}) AS _title")
    size_exprs = ", ".join(
        _extract_first_size(measure, units)
        for measure, units in UNIT_CONVERSIONS.items()
    )
    parsed_df = normalized_df.selectExpr(
        "* EXCEPT (_title)", f"{once(f'coalesce({size_exprs})')} AS _size"
    )
    is_valid = "sale_price > 0 AND pack_quantity > 0 AND _size.amount > 0"
    price_expr = f"IF({is_valid}, sale_price / (pack_quantity * _size.amount), NULL)"
    return parsed_df.selectExpr(
        "* EXCEPT (_size)", "_size.*", f"{price_expr} AS price_per_measure"
    )


def _extract_first_size(measure: str, units: dict[str, int]) -> str:
    number_expr, unit_expr = (
        f"regexp_extract(_title, r'{_SIZE_PATTERN.format(units='|'.join(units))}', {group})"
        for group in (1, 2)
    )
    when_clauses = " ".join(
        f"WHEN '{unit}' THEN {factor}" for unit, factor in units.items()
    )
    amount_expr = f"DOUBLE(CAST(replace({number_expr}, ',', '.') AS DECIMAL(8, 2)) * CASE {unit_expr} {when_clauses} END)"
    return f"IF({number_expr} = '', NULL, struct('{measure}' AS measure, {amount_expr} AS amount))"
