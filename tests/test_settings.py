import json
from datetime import datetime
from types import SimpleNamespace

import pytest

from tests.support.rows import create_df
from wakeline.schemas import PLAYERS, SchemaMismatchError, require_columns
from wakeline.session import default_settings
from wakeline.settings import Settings, SettingsError, require_settings
from wakeline.workspace import new_temp_path, shared_root


def test_precedence_is_flags_then_environment_then_config_file(tmp_path):
    config_path = tmp_path / "settings.json"
    config_path.write_text(
        json.dumps({"topic": "file", "group": "file", "state_dir": "file"})
    )
    environment = {"WAKELINE_TOPIC": "environment", "WAKELINE_GROUP": "environment"}
    settings = Settings({"topic": "flag", "group": None}, str(config_path), environment)
    assert settings.required("topic", "group", "state_dir") == [
        "flag",
        "environment",
        "file",
    ]


def test_error_lists_all_missing_settings():
    with pytest.raises(SettingsError, match="topic, state_dir$"):
        require_settings(topic=" ", seed=0, state_dir=None)


def test_parses_typed_values_and_rejects_invalid_ones():
    settings = Settings(
        {"count": "12", "since": "2025-03-03T08:00", "follow": "TRUE"}, environment={}
    )
    assert (settings.number("count"), settings.number("seed", 7)) == (12, 7)
    assert settings.moment("since") == datetime(2025, 3, 3, 8)
    assert settings.switch("follow") and not settings.switch("from_now")
    with pytest.raises(SettingsError, match="since must be a whole number"):
        settings.number("since")


def test_unreadable_config_file_raises_settings_error(tmp_path):
    with pytest.raises(SettingsError, match="cannot read"):
        Settings({}, str(tmp_path / "absent.json"))


def test_validates_columns_by_name_and_type(spark):
    players_df = create_df(spark, PLAYERS, [])
    require_columns(players_df.select(*reversed(players_df.columns)), PLAYERS, "target")
    expected_error = (
        "level should be int but is bigint; score should be bigint but is missing"
    )
    with pytest.raises(SchemaMismatchError, match=expected_error):
        require_columns(
            players_df.drop("level").withColumnRenamed("score", "level"),
            PLAYERS,
            "target",
        )


def test_default_settings_are_temporary_and_do_not_override_session_conf(spark):
    with default_settings(
        spark, {"spark.sql.shuffle.partitions": "999", "spark.wakeline.test": "on"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") != "999"
        assert spark.conf.get("spark.wakeline.test") == "on"
    assert spark.conf.get("spark.wakeline.test", None) is None


def _mock_cluster_session(conf: dict) -> SimpleNamespace:
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )


def test_temp_paths_are_unique_and_under_cluster_checkpoint_dir():
    session = _mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert new_temp_path(session, "job").startswith("hdfs:///shared/job-")
    assert new_temp_path(session, "job") != new_temp_path(session, "job")


def test_cluster_does_not_fall_back_to_local_directory():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(_mock_cluster_session({}))
