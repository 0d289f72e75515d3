import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.support.awkward import generate_edge_case_tables
from tests.support.rows import write_tables
from tests.support.settings import LARGE_INPUT_CONF
from wakeline.session import build_session


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    # Executors must be able to import the package, as they would on a cluster that has it installed.
    search_path = [str(Path(__file__).parents[1]), os.environ.get("PYTHONPATH", "")]
    os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, search_path))
    settings = {
        "spark.driver.memory": "4g",
        "spark.log.level": "OFF",
        "spark.sql.shuffle.partitions": "8",
        # The sample tables span a DST transition in this time zone, which must not affect any result.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("wakeline-tests", "local[*]", settings)
    yield session
    session.stop()


@pytest.fixture
def session_setting(spark):
    """Yield a function that overrides a Spark config value until the end of the test."""
    original_conf = {}

    def set_conf(name: str, value: object) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_large(session_setting) -> None:
    for name, value in LARGE_INPUT_CONF.items():
        session_setting(name, value)


@pytest.fixture
def own_workspace(tmp_path_factory, monkeypatch) -> Path:
    """Return an empty workspace isolated from other sessions."""
    workspace_dir = tmp_path_factory.mktemp("workspace")
    monkeypatch.setattr(
        "wakeline.workspace.shared_root", lambda spark: str(workspace_dir)
    )
    return workspace_dir


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def awkward() -> dict[str, list[dict]]:
    return generate_edge_case_tables(seed=1)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, awkward) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
