import json
from collections import defaultdict
from decimal import Decimal
from functools import partial, reduce

from tests.support.compare import assert_rows_equal
from tests.support.rows import change, create_df
from wakeline.operators import patches
from wakeline.queries import capture
from wakeline.schemas import CHANGE_EVENTS, LIVE_OPERATIONS
from wakeline.sources.tables import read_table

parse_decimal_json = partial(json.loads, parse_float=Decimal)


def test_compares_nested_fields_by_type_and_exact_value(spark):
    old_json = '{"same":[5,{"a":"\\u00e9","b":1}],"flag":1,"a/~":{"b":{"c":null,"d":{}}},"big":9007199254740993}'
    new_json = '{"big":9007199254740992.0,"a/~":{"b":{"d":[]}},"flag":true,"same":[50e-1,{"b":1,"a":"é"}],"":null}'
    events = [
        change(1, full_document=old_json),
        change(2, full_document=None),
        change(3, full_document="{cut off"),
    ]
    events += [
        change(4, full_document=new_json),
        change(5, operation_type="drop"),
        change(6, operation_type="delete"),
    ]
    patches_df = patches.compute_field_patches(
        create_df(spark, CHANGE_EVENTS, events[::-1])
    )
    assert_rows_equal(
        patches_df.filter("event_id = 'e0004'").select(
            "field_path", "change_type", "old_json", "new_json"
        ),
        [
            ("/flag", "changed", "1", "true"),
            ("/a~1~0/b/c", "removed", "null", None),
            ("/a~1~0/b/d", "changed", "{}", "[]"),
            ("/big", "changed", "9007199254740993", "9007199254740992.0"),
            ("/", "added", None, "null"),
        ],
    )
    other_counts_df = (
        patches_df.filter("event_id != 'e0004'")
        .groupBy("event_id", "change_type")
        .count()
    )
    assert_rows_equal(other_counts_df, [("e0001", "added", 4), ("e0006", "removed", 5)])


def test_replaying_patches_rebuilds_latest_documents(spark, data_root, as_if_large):
    data_dir = str(data_root / "sf0.01")
    sort_columns = ["cluster_t", "cluster_i", "event_id", "raw_id"]
    events_df = capture.change_envelopes(spark, data_dir).filter(
        "document_id IS NOT NULL"
    )
    documents_df = read_table(spark, data_dir, "change_events").select(
        "raw_id", "full_document"
    )
    latest_documents = {
        event.document_id: (
            {}
            if event.operation_type == "delete"
            else parse_decimal_json(event.full_document)
        )
        for event in events_df.join(documents_df, "raw_id")
        .orderBy(*sort_columns)
        .collect()
        if event.operation_type == "delete"
        or (event.operation_type in LIVE_OPERATIONS and event.full_document)
    }
    rebuilt_documents = defaultdict(dict)
    patches_df = capture.document_patches(spark, data_dir).join(
        events_df, ["raw_id", "event_id", "document_id"]
    )
    for patch in patches_df.orderBy(*sort_columns).collect():
        *parent_keys, field = (
            token.replace("~1", "/").replace("~0", "~")
            for token in patch.field_path.split("/")[1:]
        )
        parent = reduce(dict.get, parent_keys, rebuilt_documents[patch.document_id])
        assert parent.pop(field, "absent") == parse_decimal_json(
            patch.old_json or '"absent"'
        )
        if patch.new_json:
            parent[field] = parse_decimal_json(patch.new_json)
    assert {key: rebuilt_documents[key] for key in latest_documents} == latest_documents
