"""Strict JSON parsing built on Spark's variant type.

`from_json` coerces types and accepts duplicate keys, so it is unsuitable for validation. The variant parser
preserves types and rejects duplicate keys, but allows trailing content, which this module also rejects.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wakeline.functions.binding import let

# Map type that holds every member of a JSON object as a variant.
VARIANT_MAP_TYPE = "map<string, variant>"

# Maps the Spark type names returned by `schema_of_variant` to JSON types.
_JSON_TYPES = {
    "STRING": "string",
    "BIGINT": "number",
    "DECIMAL": "number",
    "DOUBLE": "number",
    "BOOLEAN": "boolean",
    "VOID": "null",
    "OBJECT": "object",
    "ARRAY": "array",
}

# Matches a JSON string (content in group 1) or a JSON number (group 2).
_STRING_OR_NUMBER_PATTERN = r'"((?:[^"\\]++|\\.)*+)"|(-?\d[\d.eE+-]*+)'


def variant_struct_schema(*names: str) -> str:
    """Return the DDL schema of a struct with one variant field per name."""
    return f"struct<{', '.join(f'`{name}`: variant' for name in names)}>"


def starts_with_brace(text: Column) -> Column:
    return text.rlike(r"^[ \t\r\n]*\{")


def is_object(text: Column) -> Column:
    """Check whether `text` is exactly one UTF-8 JSON object with no duplicate keys at any depth. Never returns null."""
    return (
        starts_with_brace(text) & _has_sentinel(_parse_with_sentinel(text), text)
    ).eqNullSafe(True)


def parse_object(text: Column, schema: str) -> Column:
    """Parse `text` as the struct or map type `schema`, or return null if `is_object(text)` is false."""
    return let(
        _parse_with_sentinel(text),
        lambda parsed: F.when(
            _has_sentinel(parsed, text), F.try_variant_get(parsed, "$[0]", schema)
        ),
    )


def _parse_with_sentinel(text: Column) -> Column:
    """Parse `[text, sentinel]`, using the hash of `text` as the sentinel.

    Trailing content after the first value either makes the array invalid or displaces the sentinel from index 1.
    """
    wrapped = F.concat(
        F.lit("["), text, F.lit(","), F.xxhash64(text).cast("string"), F.lit("]")
    )
    return F.when(F.is_valid_utf8(text), F.try_parse_json(wrapped))


def _has_sentinel(parsed: Column, text: Column) -> Column:
    return F.try_variant_get(parsed, "$[1]", "bigint") == F.xxhash64(text)


def get_member(value: Column, name: str) -> Column:
    """Look up a member of a variant object by exact name. Returns null if `value` is not an object."""
    return F.try_variant_get(value, f"$['{name}']", "variant")


def is_absent(value: Column) -> Column:
    """Check whether a member is missing or JSON null."""
    return value.isNull() | F.is_variant_null(value)


def is_string_or_absent(value: Column) -> Column:
    return value.isNull() | F.schema_of_variant(value).isin("STRING", "VOID")


def is_long_or_absent(value: Column) -> Column:
    """Check whether `value` is absent or a 64-bit integer written without a fraction or exponent."""
    return value.isNull() | F.schema_of_variant(value).isin("BIGINT", "VOID")


def string_value(value: Column) -> Column:
    """Return the unescaped content of a JSON string, or null for any other type."""
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def json_type(value: Column) -> Column:
    """Return the JSON type (string, number, boolean, null, object or array), or SQL null for a missing member."""
    spark_type = F.substring_index(
        F.substring_index(F.schema_of_variant(value), "<", 1), "(", 1
    )
    return F.map_from_arrays(
        F.lit(list(_JSON_TYPES)), F.lit(list(_JSON_TYPES.values()))
    )[spark_type]


def parse_with_numbers_as_strings(text: Column) -> Column:
    """Parse valid JSON, preserving each number literal as a string.

    Variants discard the original number formatting and round very long numbers.
    """
    return F.try_parse_json(F.regexp_replace(text, _STRING_OR_NUMBER_PATTERN, '"$1$2"'))


def parse_exact_long(literal: Column) -> Column:
    """Convert a JSON number literal such as 5.0 or 12e3 to a long, or return null if the conversion is lossy."""
    mantissa = F.regexp_extract(literal, r"^-?([\d.]+)", 1)
    digits = F.replace(mantissa, F.lit("."))
    exponent_text = F.regexp_extract(literal, r"[eE](.+)", 1)
    exponent = (
        F.when(exponent_text == "", 0)
        .otherwise(exponent_text.try_cast("int"))
        .cast("bigint")
    )
    # The magnitude is significand * 10**trailing_zeros, which is fractional if `trailing_zeros` is negative.
    significand = F.btrim(digits, F.lit("0"))
    trailing_zeros = (
        F.length(F.substring_index(mantissa, ".", 1))
        + exponent
        - F.length(F.rtrim(digits, F.lit("0")))
    )
    sign = F.when(literal.startswith("-"), "-").otherwise("")
    integer_text = F.concat(
        sign, significand, F.repeat(F.lit("0"), trailing_zeros.try_cast("int"))
    )
    return F.when(significand == "", F.lit(0)).when(
        trailing_zeros.between(0, 18), integer_text.try_cast("bigint")
    )
