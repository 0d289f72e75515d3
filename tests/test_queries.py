"""Run every query on three datasets and compare the result with its reference SQL, if any.

Results of queries without reference SQL are verified in their operators' tests.
"""

import inspect
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests.support.compare import assert_matches_sql
from tests.support.settings import LARGE_INPUT_CONF
from wakeline.queries import catalog, duckdb_sql

QUERIES = catalog()
STATEMENTS = duckdb_sql.load_statements()

EMPTY_INPUT_ROW_COUNTS = {"sampled_drift_estimate": 1, "change_volume_forecast": 24}

# These queries report what a run changed, or fail if their output already exists.
NON_IDEMPOTENT_QUERIES = {
    "guarded_merge",
    "trim_consumed_topic",
    "apply_stop_during_outage",
    "synthetic_source_players",
}


def _assert_query_result(
    spark, name: str, tables: str, data_dir: str, work_dir: str
) -> None:
    query = QUERIES[name]
    if (
        tables == "sample"
        and "work_dir" in inspect.signature(query).parameters
        and name not in NON_IDEMPOTENT_QUERIES
    ):
        first_count = query(spark, data_dir, work_dir).count()
        result_df = query(spark, data_dir, work_dir)
        assert result_df.count() == first_count
    else:
        result_df = query(spark, data_dir)
    if name in STATEMENTS:
        assert_matches_sql(result_df, STATEMENTS[name], data_dir)
    else:
        rows = result_df.collect()
        assert tables != "empty" or len(rows) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def checks(request, spark, tmp_path_factory):
    """Submit the selected query checks for one dataset and yield their futures, keyed by query name.

    Checks run concurrently because small jobs leave most cores idle. Idempotent queries that write output
    run twice on the sample dataset. The edge-case ("awkward") dataset uses the large-input plans.
    """
    tables = request.param
    session = spark.newSession()
    for setting in LARGE_INPUT_CONF.items() if tables == "awkward" else ():
        session.conf.set(*setting)
    data_dir = request.getfixturevalue(f"{tables}_dir")
    work_root = tmp_path_factory.mktemp("work")
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.function is test_query
    ]
    names = [case["name"] for case in cases if case["checks"] == tables]
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(
                _assert_query_result,
                session,
                name,
                tables,
                data_dir,
                f"{work_root}/{name}",
            )
            for name in names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query(checks, name):
    checks[name].result()


def test_every_reference_sql_has_a_query_and_every_query_is_documented():
    assert set(STATEMENTS) <= set(QUERIES)
    query_docs = (Path(__file__).parents[1] / "docs/queries.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in QUERIES if f"| `{name}` |" not in query_docs] == []
