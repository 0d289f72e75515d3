import json

import pytest

from tests.support import reading
from tests.support.compare import assert_rows_equal
from tests.support.rows import change, create_df
from wakeline.operators import documents
from wakeline.queries import apply
from wakeline.schemas import CHANGE_EVENTS, MAPPED_FIELDS, MESSAGE_ORDER, ROW_OPERATIONS
from wakeline.sources.tables import read_table

JSON_TYPES = {
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    dict: "object",
    list: "array",
}


def test_infers_integer_or_float_from_literal_syntax(spark):
    expected = [
        (literal, "integer") for literal in ("5", "-0", "9" * 19, "9" * 30, "9" * 400)
    ]
    expected += [
        (literal, "float") for literal in ("5.0", "5e0", "1E30", "9" * 30 + ".0")
    ]
    document_json = (
        "{" + ",".join(f'"{literal}":{literal}' for literal, _ in expected) + "}"
    )
    profile_df = documents.profile_fields(
        create_df(spark, CHANGE_EVENTS, [change(1, full_document=document_json)])
    )
    assert_rows_equal(profile_df.select("field_name", "json_type"), expected)


def test_distinguishes_large_integer_and_float_literals_across_documents(spark):
    literals = ["9" * 19, "9" * 19 + ".0", "9" * 50, "9e50", "8" * 50]
    changes = [
        change(i, full_document=f'{{"n":{literal}}}')
        for i, literal in enumerate(literals)
    ]
    profile_df = documents.profile_fields(create_df(spark, CHANGE_EVENTS, changes))
    assert_rows_equal(
        profile_df.select("json_type", "documents"), [("integer", 3), ("float", 2)]
    )


def _get_latest_extra_fields(messages) -> dict[tuple, object]:
    records = []
    for message in messages:
        envelope = reading.parse_strict_object(message.msg_value)
        if (
            not reading.get_rejection_reason(envelope)
            and envelope["operation_type"] in ROW_OPERATIONS
        ):
            fields = reading.select_document(envelope)
            records.append(
                message.asDict()
                | reading.envelope_to_record(envelope)
                | {"fields": fields}
            )
    latest_by_id = {
        row["id"]: row
        for row in sorted(
            records, key=lambda row: [row[name] for name in MESSAGE_ORDER]
        )
    }
    return {
        (player_id, name): value
        for player_id, record in latest_by_id.items()
        for name, value in (record["fields"] or {}).items()
        if record["cdc_operation"] != "delete"
        and name not in MAPPED_FIELDS
        and value is not None
    }


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_side_table_contains_extra_fields_of_latest_documents(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = _get_latest_extra_fields(
        read_table(spark, data_dir, "topic_messages").collect()
    )
    rows = apply.extra_fields_side_table(spark, data_dir).collect()
    assert len(rows) == len(expected) > 0
    for row in rows:
        value = expected[row.id, row.field_name]
        assert (row.json_type, json.loads(row.value_json)) == (
            JSON_TYPES[type(value)],
            value,
        )
        assert row.string_value == {"string": value, "boolean": json.dumps(value)}.get(
            row.json_type
        )
        assert row.number_value == (value if row.json_type == "number" else None)
