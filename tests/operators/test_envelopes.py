import json

import pytest

from tests.support import reading
from tests.support.compare import assert_rows_equal
from tests.support.rows import change, create_df
from wakeline.operators import envelopes
from wakeline.queries import capture
from wakeline.schemas import CHANGE_EVENTS
from wakeline.sources.tables import read_table


def test_event_id_falls_back_from_oid_to_data_to_raw_id(spark):
    parsed_ids = {
        '{"$oid":"ab"}': "ab",
        '{"_data":"82"}': "82",
        '{"_data":"82","$oid":"ab"}': "ab",
        '{"_data":""}': "",
    }
    parsed_ids |= {'{"$oid":5, "_data":"a\\"b"}': 'a"b'}
    passthrough_ids = [
        "82",
        '"82"',
        '{"_data":82}',
        '{"_Data":"82"}',
        '{"_data":"82"} ]',
        '{"_data":"a","_data":"b"}',
    ]
    expected = parsed_ids | {raw_id: raw_id for raw_id in passthrough_ids}
    changes_df = create_df(
        spark, CHANGE_EVENTS, [change(1, raw_id=raw_id) for raw_id in expected]
    )
    assert_rows_equal(
        envelopes.with_event_header(changes_df).select("raw_id", "event_id"),
        expected.items(),
    )


def test_documents_are_published_verbatim(spark):
    document_json = '{"level": 5.0, "huge": 123456789012345678901234567890123456789012, "nested": {"a": [null]}, "": null}'
    changes_df = create_df(
        spark, CHANGE_EVENTS, [change(1, full_document=document_json)]
    )
    messages_df = envelopes.to_messages(envelopes.to_envelopes(changes_df))
    (summary,) = envelopes.describe_messages(messages_df).collect()
    assert document_json in summary.msg_value
    assert summary.document_fields == 4


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_captured_messages_deserialize_to_source_events(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    messages_df = capture.capture_changes_to_topic(spark, data_dir)
    events_df = capture.change_envelopes(spark, data_dir)
    assert_rows_equal(messages_df.drop("msg_value"), events_df.drop("raw_id").collect())

    payloads_by_key = {
        row.msg_key: reading.parse_strict_object(row.msg_value.encode())
        for row in messages_df.collect()
    }
    for event in events_df.join(
        read_table(spark, data_dir, "change_events"), ["raw_id", "operation_type"]
    ).collect():
        assert payloads_by_key[event.event_id] == {
            "id": event.event_id,
            "operation_type": event.operation_type,
            "namespace": {
                "database": event.ns_database,
                "collection": event.ns_collection,
            },
            "document_key": json.loads(event.document_key or "null"),
            "full_document": json.loads(event.full_document or "null"),
            "cluster_time": {"T": event.cluster_t, "I": event.cluster_i},
        }
