import json

import pytest

from tests.support.compare import assert_matches_sql, assert_rows_equal
from tests.support.rows import (
    change,
    compact_json,
    make_document,
    player,
    record,
    write_tables,
)
from wakeline import cli
from wakeline.queries import catalog, duckdb_sql
from wakeline.sinks.players import PlayersTable


@pytest.fixture
def run(spark, monkeypatch, capsys):
    """Provide a function that runs a CLI command in the test Spark session and returns its stdout."""
    monkeypatch.setattr(cli, "build_session", lambda name: spark)

    def run_command(*args: str, **settings: object) -> str:
        cli.main(
            [
                *args,
                *(
                    f"--{name.replace('_', '-')}={value}"
                    for name, value in settings.items()
                ),
            ]
        )
        return capsys.readouterr().out

    return run_command


def test_capture_and_apply_run_as_separate_commands(
    spark, run, tmp_path, sample_dir, monkeypatch
):
    config = tmp_path / "settings.json"
    config.write_text(
        json.dumps(
            {"topic_dir": f"{tmp_path}/topic", "target_dir": f"{tmp_path}/players"}
        )
    )
    monkeypatch.setenv("WAKELINE_TOPIC", "changes")
    capture_out = run(
        "capture",
        config=config,
        changes=f"{sample_dir}/change_events.parquet",
        state_dir=tmp_path / "c",
    )
    apply_out = run(
        "apply",
        config=config,
        initial_players=f"{sample_dir}/players.parquet",
        state_dir=tmp_path / "a",
    )
    run("compact", config=config)
    run("export", config=config, output_dir=tmp_path / "export")

    exported_df = spark.read.parquet(f"{tmp_path}/export")
    assert_matches_sql(
        exported_df,
        duckdb_sql.load_statements()["replicate_changes_to_players"],
        sample_dir,
    )
    assert run("status", state_dir=tmp_path / "a") == apply_out
    prometheus_out = run("status", "--prometheus", state_dir=tmp_path / "c")
    assert (
        f"capture_events_total {json.loads(capture_out)['events_captured']}\n"
        in prometheus_out
    )
    assert len(run("retired", table_dir=tmp_path / "players").splitlines()) == 2


def test_redrive_merge_repair_and_purge_on_replicated_table(spark, run, tmp_path):
    write_tables(
        tmp_path,
        change_events=[
            change(1, "a"),
            change(2, "b", full_document=compact_json(make_document("b", score="2"))),
        ],
        staged_records=[record(3, "c")],
        source_players=[player("a"), player("c")],
    )
    target = tmp_path / "target"
    records_path = tmp_path / "staged_records.parquet"

    def read_scores():
        return PlayersTable(spark, target).read().select("id", "score")

    run(
        "replicate",
        changes=tmp_path / "change_events.parquet",
        target_dir=target,
        state_dir=tmp_path / "state",
    )
    run(
        "redrive",
        state_dir=tmp_path / "state/apply",
        target_dir=target,
        output_dir=tmp_path / "redrive",
    )
    run("merge", target_dir=target, records=records_path)
    assert_rows_equal(read_scores(), [("a", 1), ("b", 2), ("c", 3)])

    export_path = tmp_path / "source_players.parquet"
    run(
        "repair",
        target_dir=target,
        source_export=export_path,
        run_time="2025-01-01",
        output_dir=tmp_path / "repairs",
    )
    run(
        "purge",
        target_dir=target,
        records=records_path,
        output_dir=tmp_path / "tombstones",
    )
    assert_rows_equal(read_scores(), [("a", 10), ("c", 3)])


def test_queries_can_be_listed_and_run(run, sample_dir):
    assert [line.split(":")[0] for line in run("query").splitlines()] == list(catalog())
    assert "+Inf" in run("query", name="latency_histogram", data_dir=sample_dir)


@pytest.mark.parametrize(
    ("command", "settings", "complaint"),
    [
        ("capture", {"topic": "changes"}, "missing required settings: topic_dir"),
        ("backfill", {}, "missing required settings: archive_dir, output_dir"),
        ("compact", {"target_dir": "absent"}, "no table at absent"),
        (
            "generate",
            {"count": "many", "output_dir": "unused"},
            "count must be a whole number",
        ),
        (
            "query",
            {"name": "nonsense", "data_dir": "unused"},
            "there is no query named nonsense",
        ),
    ],
)
def test_invalid_settings_fail_fast(run, capsys, command, settings, complaint):
    with pytest.raises(SystemExit):
        run(command, **settings)
    assert complaint in capsys.readouterr().err
