"""Expressions for parsing listing titles and links."""

import unicodedata
from functools import cache

# Pack size patterns in priority order: "x2"; "combo 3", "lốc 4"; "6 gói", "12 lon".
PACK_PATTERNS = (
    r"x\s*(\d+)",
    r"(?:combo|set|mua|lốc|thùng)\s*(\d+)",
    r"(\d+)\s*(?:gói|hộp|bịch|chai|lon|cuộn)",
)
# Fallback for listings without a brand, and the unit used for all listings ("piece").
NO_BRAND = "No Brand"
DEFAULT_UNIT = "Cái"

_WORD_CHARACTERS = r"\p{L}\p{Nd}"


def match_pack_rule(title: str) -> str:
    """Return the 1-based index of the first pack pattern that matches the title, or 0 if none does."""
    matches = enumerate(_extract_pack_digits(title, whole_words=False), start=1)
    return (
        "CASE "
        + " ".join(f"WHEN {digits} IS NOT NULL THEN {rule}" for rule, digits in matches)
        + " ELSE 0 END"
    )


def pack_quantity(title: str, whole_words: bool = False) -> str:
    """Extract the pack size from a title: 1 if no pattern matches, null if the number overflows 64 bits.

    By default a pattern may match inside a word, consistent with existing scraper behavior, so "Max 500ml" is a pack
    of 500. With ``whole_words``, a match must not be adjacent to a letter or digit on either side.
    """
    unicode_digits, ascii_digits = _build_digit_translation()
    digits = f"coalesce({', '.join(_extract_pack_digits(title, whole_words))}, '1')"
    return (
        f"try_cast(translate({digits}, '{unicode_digits}', '{ascii_digits}') AS BIGINT)"
    )


def parse_stated_pack_quantity(text: str) -> str:
    """Parse a message's pack size: 1 if it is missing, null if it is not a 32-bit integer."""
    return f"try_cast(coalesce({text}, '1') AS INT)"


def item_name(title: str) -> str:
    """Lowercase the title and collapse whitespace to form a key for grouping listings by item; null if blank."""
    return rf"nullif(trim(regexp_replace(lower({title}), r'\s+', ' ')), '')"


def title_tokens(title: str) -> str:
    """Split the title into lowercase alphanumeric tokens, preserving order."""
    return f"regexp_extract_all(lower({title}), r'[{_WORD_CHARACTERS}]+', 0)"


def title_words(title: str) -> str:
    """Return the title's distinct tokens in sorted order."""
    return f"sort_array(array_distinct({title_tokens(title)}))"


def link_host(link: str) -> str:
    """Extract the host between a leading ``https://`` and the next slash, or null for other URL formats."""
    return _extract_first_group(link, r"\Ahttps://([^/]*)/")


def _extract_pack_digits(title: str, whole_words: bool) -> list[str]:
    boundary = f"[^{_WORD_CHARACTERS}]"
    prefix, suffix = (
        (rf"(?:\A|{boundary})", rf"(?:\z|{boundary})") if whole_words else ("", "")
    )
    return [
        _extract_first_group(f"lower({title})", f"(?U){prefix}{pattern}{suffix}")
        for pattern in PACK_PATTERNS
    ]


def _extract_first_group(text: str, pattern: str) -> str:
    """Extract the first capture group, or null if there is no match (``regexp_extract`` returns an empty string)."""
    return f"get(regexp_extract_all({text}, r'{pattern}', 1), 0)"


@cache
def _build_digit_translation() -> tuple[str, str]:
    """Return all non-ASCII decimal digits, such as full-width digits, and their ASCII equivalents."""
    digits = "".join(filter(str.isdecimal, map(chr, range(0x80, 0x20000))))
    return digits, "".join(str(unicodedata.decimal(digit)) for digit in digits)
