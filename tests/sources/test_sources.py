import json
import re

import numpy as np
import pytest

from tests.support.compare import assert_rows_equal
from tests.support.rows import START, create_df
from wakeline.operators import envelopes, messages
from wakeline.operators.positions import Position
from wakeline.schemas import PLAYERS, SchemaMismatchError
from wakeline.sources.change_stream import (
    CONNECTOR_SCHEMA,
    build_connector_options,
    from_connector_rows,
)
from wakeline.sources.synthetic import generate_players, write_player_documents
from wakeline.sources.tables import read_validated_parquet


def test_generated_values_are_uniform_and_independent(spark):
    count = 20_000
    players = generate_players(spark, count, seed=1, run_time=START).collect()
    assert [player.seq_no for player in players] == list(range(1, count + 1))
    assert (
        len(
            {
                player.id
                for player in players
                if re.fullmatch(r"player-\d+-\d+", player.id)
            }
        )
        == count
    )

    samples = np.array(
        [
            (int(player.username.removeprefix("user_")), player.level, player.score)
            for player in players
        ]
    )
    lower = np.array([0, 1, 0])
    upper = np.array([999_999, 100, 999_999])
    assert (samples >= lower).all() and (samples <= upper).all()
    assert (
        abs(samples.mean(axis=0) - (lower + upper) / 2)
        < 5 * samples.std(axis=0) / count**0.5
    ).all()
    assert (abs(np.corrcoef(samples.T) - np.eye(3)) < 5 / count**0.5).all()


def test_written_documents_are_deterministic_for_a_seed(
    spark, tmp_path, session_setting
):
    expected = generate_players(spark, 50, seed=1, run_time=START).collect()
    assert not set(expected) & set(
        generate_players(spark, 50, seed=2, run_time=START).collect()
    )
    session_setting("spark.sql.leafNodeDefaultParallelism", 7)
    assert_rows_equal(
        write_player_documents(spark, f"{tmp_path}/players", 50, 1, START), expected
    )
    document = json.loads(
        min(tmp_path.glob("players/*.json")).read_text().splitlines()[0]
    )
    assert (document["_id"], document["created_at"]) == (
        expected[0].id,
        "2025-03-09T02:00:00.000000Z",
    )


def test_connector_extended_json_is_parsed_into_typed_record(spark):
    key = {"_id": {"$oid": "65dd1a540003758cc1003660"}}
    fields = {
        "username": '{"$oid": "x"}',
        "created_at": {"$date": "2025-03-09T02:00:00Z"},
    }
    row = {
        "_id": json.dumps({"_data": "82AB"}),
        "operationType": "insert",
        "ns": {"db": "game", "coll": "players"},
        "clusterTime": json.dumps({"$timestamp": {"t": 12345, "i": 2}}),
        "documentKey": json.dumps(key),
        "fullDocument": json.dumps(key | fields),
    }
    changes_df = from_connector_rows(create_df(spark, CONNECTOR_SCHEMA, [row]))
    messages_df = envelopes.to_messages(envelopes.to_envelopes(changes_df))
    records_df = messages.validate(messages_df).select(
        "route", "event_id", "id", "username", "created_at", "ordinal"
    )
    assert_rows_equal(
        records_df,
        [("valid", "82AB", "65dd1a540003758cc1003660", '{"$oid": "x"}', START, 2)],
    )


def test_connector_starts_from_saved_position_or_defaults_to_latest():
    source = "mongodb://source.example", "game", "players"
    assert "change.stream.startup.mode" not in build_connector_options(*source, None)
    resume_options = build_connector_options(*source, Position(12345, 2, "82AB"))
    assert (
        resume_options["change.stream.startup.mode.timestamp.start.at.operation.time"]
        == "12345"
    )


def test_read_validated_parquet_rejects_missing_column(spark, tmp_path):
    create_df(spark, PLAYERS, []).drop("score").write.parquet(f"{tmp_path}/players")
    with pytest.raises(
        SchemaMismatchError, match="score should be bigint but is missing"
    ):
        read_validated_parquet(spark, tmp_path / "players", "players")
