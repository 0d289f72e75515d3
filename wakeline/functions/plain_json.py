"""Fast-path regexes for typical producer JSON: no escapes, bounded numbers and shallow nesting.

Matching is much cheaper than parsing. Input that matches is guaranteed to pass the strict parser with the
same values. Input that does not match may still be valid and falls back to that parser.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from wakeline.functions.binding import let

# Enumerate the characters so that Java uses a bit set lookup instead of a chain of range checks.
_UNESCAPED_CHARS = re.escape(
    "".join(chr(code) for code in range(0x20, 0x7F) if chr(code) not in '"\\')
)

# Match the content of a non-empty string. TEXT excludes U+FFFD, the replacement character for invalid UTF-8.
ASCII_PATTERN = rf"[{_UNESCAPED_CHARS}]++"
TEXT = rf"(?:{ASCII_PATTERN}|[\x{{a0}}-\x{{fffc}}])++"

# Epoch seconds or an ordinal, limited to values guaranteed to fit in an unsigned 32-bit integer.
CLOCK_VALUE_PATTERN = r"(?:[1-3]\d{9}|[1-9]\d{0,8}+|0)"

# The parser is faster above this size, because the regexes rescan the input for each extra field.
_MAX_FAST_PATH_BYTES = 4096

DOCUMENT_KEY_PATTERN = rf'\{{"_id": ?"{ASCII_PATTERN}"\}}'
RAW_EVENT_ID_PATTERN = rf'\{{"(?:_data|\$oid)": ?"(?<event>{ASCII_PATTERN})"\}}'


def _integer_pattern(max_digits: int) -> str:
    return rf"(?:-?[1-9]\d{{0,{max_digits - 1}}}+|0)"


def _at_most_once_pattern(group: str) -> str:
    """Build a zero-width regex that fails the second time it is reached."""
    return rf"(?<{group}>(?!\k<{group}>))"


def _unique_key_pattern(group: str) -> str:
    """Build a regex for a key that is not repeated later in the input."""
    return rf'"(?<{group}>\w{{1,64}}+)":(?!(?s:.*)"\k<{group}>":) ?'


def _player_document_pattern() -> str:
    value_patterns = {
        "username": rf'"(?<username>{TEXT})?"',
        "level": rf"(?<level>{_integer_pattern(9)})",
        "score": rf"(?<score>{_integer_pattern(18)})",
        "created_at": rf'"(?<created>{ASCII_PATTERN})"',
        "updated_at": rf'"(?<updated>{ASCII_PATTERN})"',
    }
    mapped_fields = [
        rf'"{name}": ?{_at_most_once_pattern(f"seen{index}")}(?:{pattern}|null)'
        for index, (name, pattern) in enumerate(value_patterns.items())
    ]
    scalar = (
        rf'(?:"(?:{TEXT})?"|{_integer_pattern(18)}(?:\.\d{{1,18}}+)?|true|false|null)'
    )
    flat_array = rf"\[(?:{scalar}(?:, ?{scalar})*+)?\]"
    flat_object = rf'\{{(?:{_unique_key_pattern("inner")}{scalar}(?:, ?(?=")|(?=\}}))){{0,16}}+\}}'
    extra_field = rf'(?!"(?:_id|{"|".join(value_patterns)})"){_unique_key_pattern("extra")}(?:{scalar}|{flat_array}|{flat_object})'
    return rf'\{{"_id": ?"(?<id>{ASCII_PATTERN})"(?:, ?(?:{"|".join([*mapped_fields, extra_field])})){{0,32}}+\}}'


# Matches a player document: `_id` first, then mapped and extra fields in any order.
PLAYER_DOCUMENT_PATTERN = _player_document_pattern()


def _null_if_too_long(text: Column) -> Column:
    return F.when(F.octet_length(text) <= _MAX_FAST_PATH_BYTES, text)


def matches_pattern(text: Column, pattern: str) -> Column:
    """Check whether `text` is within the fast-path size limit and fully matches `pattern`. Never returns null."""
    return _null_if_too_long(text).rlike(rf"^{pattern}\z").eqNullSafe(True)


def extract_string_value(text: Column) -> Column:
    """Extract the string value from JSON matching `DOCUMENT_KEY_PATTERN` or `RAW_EVENT_ID_PATTERN`."""
    return F.substring_index(F.substring_index(text, '"', -2), '"', 1)


def extract_groups(
    text: Column, pattern: str, groups: Sequence[Sequence[str]]
) -> Column:
    """Return an array with one string per entry in `groups`, or null if `matches_pattern(text, pattern)` is false.

    Each entry lists mutually exclusive capture groups and yields the value of whichever matched. The first entry
    must never be empty. A single replacement extracts all groups; `regexp_extract` would match once per group.
    """
    group_indices = {
        name: index
        for index, name in enumerate(re.findall(r"\(\?<(\w+)>", pattern), start=1)
    }
    replacement = '"'.join(
        "".join(f"${group_indices[name]}" for name in entry) for entry in groups
    )
    delimited = F.regexp_replace(
        _null_if_too_long(text), rf"^(?:{pattern}\z|(?s:.*+))", replacement
    )
    return let(
        F.split(delimited, '"'), lambda captures: F.when(captures[0] != "", captures)
    )
