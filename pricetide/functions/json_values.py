"""Strict parsing of untrusted JSON.

Values are stored as ``VARIANT`` to distinguish cases that a typed ``from_json`` would conflate: a missing key
(SQL null), a JSON null, the number 3, the number 3.0 and the string "3".
"""

from pyspark.sql import DataFrame

from pricetide.functions import once, quoted

# Maps Spark type name prefixes to JSON types.
_JSON_TYPES = {
    "STRI": "string",
    "BIGI": "number",
    "DECI": "number",
    "DOUB": "number",
    "BOOL": "boolean",
    "VOID": "null",
    "OBJE": "object",
    "ARRA": "array",
}
# Matches the next number, skipping strings, keywords and punctuation.
_NEXT_NUMBER_PATTERN = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'


def json_object_schema(*keys: str) -> str:
    """Build a struct schema with one ``VARIANT`` field per JSON key."""
    return f"STRUCT<{', '.join(f'`{key}`: VARIANT' for key in keys)}>"


def with_parsed_json(
    df: DataFrame, output_col: str, text: str, schema: str
) -> DataFrame:
    """Parse ``text`` with ``schema`` into ``output_col``, which is null unless the text is exactly one JSON object.

    Spark's parser ignores anything after the first value. To detect trailing content, the text is wrapped in an
    array followed by its own hash, which is only parsed as the second element if nothing comes between them.
    """
    checksum = f"xxhash64({text})"
    wrapped_df = df.selectExpr(
        "*", f"try_parse_json(concat('[', {text}, ',', {checksum}, ']')) AS _sealed"
    )
    checksum_matches = f"try_variant_get(_sealed, '$[1]', 'BIGINT') = {checksum}"
    parsed = f"CASE WHEN {checksum_matches} THEN try_variant_get(_sealed, '$[0]', '{schema}') END"
    return wrapped_df.selectExpr(
        "* EXCEPT (_sealed)", f"{once(parsed)} AS {output_col}"
    )


def has_value(value: str) -> str:
    """Check that the key is present and its value is not a JSON null."""
    return f"({value} IS NOT NULL AND NOT is_variant_null({value}))"


def json_type(value: str) -> str:
    """Return 'string', 'number', 'boolean', 'null', 'object' or 'array', or SQL null for a missing key."""
    map_entries = ", ".join(
        f"'{prefix}', '{name}'" for prefix, name in _JSON_TYPES.items()
    )
    return f"map({map_entries})[left(schema_of_variant({value}), 4)]"


def int32(value: str) -> str:
    """Return the value if it is a JSON integer that fits in 32 bits, otherwise null."""
    return f"CASE WHEN schema_of_variant({value}) = 'BIGINT' THEN try_cast({value} AS INT) END"


def json_value_text(value: str, document: str, path: str) -> str:
    """Return a decoded string, or a number's original text at ``path`` in ``document``. Nulls stay null."""
    is_fraction = f"left(schema_of_variant({value}), 4) IN ('DECI', 'DOUB')"
    return _preserve_number_format(f"STRING({value})", is_fraction, document, path)


def restore_number_text(text: str, document: str, path: str) -> str:
    """Restore number formatting like ``json_value_text``, for a value that ``from_json`` already parsed as a string."""
    return _preserve_number_format(
        text, rf"{text} RLIKE r'^-?[0-9]+\.'", document, path
    )


def extract_top_level_value(document: str, key: str) -> str:
    """Extract a top-level value from a valid JSON object as text, or null if it is missing or null.

    Parsing costs several times as much as reading the document from disk, so unsigned integers use a substring fast
    path. This is safe: the pattern cannot occur inside a string, and a nested key is followed by two closing braces.
    """
    suffix = f"""substring_index({document}, ', "{key}": ', -1)"""
    value = f"substring_index(substring_index({suffix}, ',', 1), '}}', 1)"
    is_top_level_int = f"substring_index({suffix}, '}}', 2) = {suffix} AND btrim({value}, '0123456789') = ''"
    return f"IF({is_top_level_int}, {value}, get_json_object({document}, '$.{key}'))"


def default_if_absent(value: str, text: str, default: str) -> str:
    """Return ``default`` if the key is missing, otherwise ``text``. A JSON null does not count as missing."""
    return f"IF({value} IS NULL, {quoted(default)}, {text})"


def to_json_line(**fields: str) -> str:
    """Serialize the given fields as one line of JSON, including null fields."""
    struct_args = ", ".join(f"'{key}', {value}" for key, value in fields.items())
    return f"to_json(named_struct({struct_args}), map('ignoreNullFields', 'false'))"


def _preserve_number_format(
    text: str, is_fraction: str, document: str, path: str
) -> str:
    """Recover a fractional number's original text by reparsing the document with its numbers quoted.

    Parsing normalizes 12.10 to 12.1, though such values are rare. Numbers sort before letters, so a string
    comparison short-circuits the more expensive check for most values.
    """
    original_text = f"""get_json_object(regexp_replace({document}, r'{_NEXT_NUMBER_PATTERN}', '$1"$2"'), {path})"""
    return f"IF({text} < 'A' AND {is_fraction}, {original_text}, {text})"
