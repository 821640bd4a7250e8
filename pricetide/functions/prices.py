"""Price calculations. Division uses integer arithmetic to avoid floating-point error."""


def rounded_quotient(numerator: str, denominator: str, precision: int = 12) -> str:
    """Divide two integers, rounding half away from zero to two decimals. Division by zero returns null."""
    dividend = f"CAST({numerator} AS BIGINT)"
    divisor = f"CAST({denominator} AS BIGINT)"
    hundredths = f"({dividend} * 200 + IF({dividend} < 0, -1, 1) * abs({divisor})) DIV ({divisor} * 2)"
    quotient = f"CAST(CAST({hundredths} AS DECIMAL({precision}, 0)) * 0.01 AS DECIMAL({precision}, 2))"
    return f"CASE WHEN {divisor} != 0 THEN {quotient} END"


def unit_price(sale_price: str, pack_quantity: str) -> str:
    """Return the price per item, or null if the pack size is zero or unknown."""
    return rounded_quotient(sale_price, pack_quantity)


def percent_change(start: str, end: str, of: str, precision: int = 12) -> str:
    """Return ``end - start`` as a percentage of ``of``, rounded to two decimals."""
    return rounded_quotient(f"(CAST({end} AS BIGINT) - {start}) * 100", of, precision)


def at_most_percent(price: str, percent: int, of: str) -> str:
    """Check whether ``price`` is at most ``percent`` percent of ``of``, without rounding."""
    return f"({price} * 100L <= {of} * {percent:d}L)"
