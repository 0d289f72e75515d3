"""Field-level diffs between consecutive versions of each document."""

import json
import sys
from collections.abc import Iterator
from dataclasses import dataclass, field
from decimal import Decimal, InvalidOperation

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.operations import is_delete, is_live
from wakeline.operators.envelopes import document_id, to_envelopes, with_event_header
from wakeline.plans.ordered import OrderedGroups, previous_value

_ORDER_COLUMNS = ("cluster_t", "cluster_i", "event_id", "raw_id")
_PATCH_FIELDS = ("field_path", "change_type", "old_json", "new_json")
_ABSENT = object()

# Spark accepts documents nested up to 1,000 levels deep.
_RECURSION_LIMIT = 5000


def compute_field_patches(changes: DataFrame) -> DataFrame:
    """Return one row per change and field that differs from the previous document version, with its JSON Pointer.

    A delete yields an empty document, which is also the baseline for the first version. Objects are compared
    recursively, and all other values as a whole. Numbers are compared by value, and JSON null is a regular value.
    """
    operation = "operation_type"
    keyed = changes.withColumn("document_id", document_id("document_key"))
    document = F.when(is_delete(operation), "{}").when(
        is_live(operation), F.col("full_document")
    )
    versions = (
        to_envelopes(keyed)
        .filter("decodable")
        .select("document_id", *_ORDER_COLUMNS, document.alias("document"))
    )
    diff_udf = F.arrow_udf(
        _diff_documents,
        f"array<struct<{', '.join(f'{name}: string' for name in _PATCH_FIELDS)}>>",
    )
    return (
        OrderedGroups(with_event_header(keyed), ["document_id"], _ORDER_COLUMNS)
        .scan(versions.dropna(), before=previous_value(F.col("document")))
        .select(
            "raw_id",
            "document_id",
            "event_id",
            F.inline(diff_udf(F.coalesce("before", F.lit("{}")), "document")),
        )
        .select(
            "raw_id",
            "field_path",
            "document_id",
            "event_id",
            "change_type",
            "old_json",
            "new_json",
        )
    )


@dataclass(slots=True)
class _Number:
    """A JSON number compared by exact value, never equal to a boolean. Spark's VARIANT would round long numbers."""

    value: Decimal | str
    spelling: str = field(compare=False)


def _parse_number(spelling: str) -> _Number:
    try:
        return _Number(Decimal(spelling), spelling)
    except InvalidOperation:
        return _Number(spelling, spelling)


def _diff_documents(before: pa.Array, after: pa.Array) -> pa.Array:
    sys.setrecursionlimit(max(sys.getrecursionlimit(), _RECURSION_LIMIT))
    parse = json.JSONDecoder(parse_int=_parse_number, parse_float=_parse_number).decode
    pairs = zip(before.to_pylist(), after.to_pylist())
    patches = [list(_diff_fields(parse(old), parse(new), "")) for old, new in pairs]
    return pa.array(
        patches, pa.list_(pa.struct(dict.fromkeys(_PATCH_FIELDS, pa.string())))
    )


def _diff_fields(before: dict, after: dict, parent_path: str) -> Iterator[tuple]:
    for name in before | after:
        old = before.get(name, _ABSENT)
        new = after.get(name, _ABSENT)
        if old == new:
            continue
        path = f"{parent_path}/{name.replace('~', '~0').replace('/', '~1')}".encode(
            errors="backslashreplace"
        ).decode()
        if isinstance(old, dict) and isinstance(new, dict):
            yield from _diff_fields(old, new, path)
        else:
            change_type = (
                "added"
                if old is _ABSENT
                else "removed" if new is _ABSENT else "changed"
            )
            yield path, change_type, _as_json(old), _as_json(new)


def _as_json(value: object) -> str | None:
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                [
                    f"{json.dumps(name)}:{_as_json(member)}"
                    for name, member in value.items()
                ]
            )
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join([_as_json(element) for element in value]) + "]"
    if isinstance(value, _Number):
        return value.spelling
    return None if value is _ABSENT else json.dumps(value)
