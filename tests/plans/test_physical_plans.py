"""Tests for properties of the operators' physical plans that only matter at scale."""

import re

import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_rows_equal
from tests.support.rows import append_rows, at, change, record
from wakeline.operators import merge, messages, offsets
from wakeline.operators.batching import _compute_carryover
from wakeline.operators.history import build_version_history
from wakeline.plans.evaluation import cached, run_concurrently, use_all_cores
from wakeline.plans.joins import lookup_join
from wakeline.plans.ordered import OrderedGroups
from wakeline.queries import audits, batching, history, metrics, models
from wakeline.schemas import MESSAGE_ORDER
from wakeline.sinks.folded import UpsertTable
from wakeline.sinks.players import PlayersTable
from wakeline.sources.tables import read_tables, stream_table
from wakeline.streaming.bursts import track_bursts
from wakeline.streaming.replicate import ReplicationPipeline


@pytest.fixture
def plan_of(capsys, session_setting):
    session_setting("spark.sql.maxMetadataStringLength", 1000)

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def test_messages_are_parsed_once_and_partially_aggregated_before_single_shuffle(
    spark, sample_dir, plan_of
):
    players_df, topic_df = read_tables(spark, sample_dir, "players", "topic_messages")
    plan = plan_of(
        merge.upsert(players_df, messages.get_valid_records(topic_df), MESSAGE_ORDER)
    )
    assert (
        plan.count("Exchange"),
        plan.count("regexp_replace"),
        plan.count("parseJson"),
    ) == (1, 1, 1)
    assert "partial_max" in plan
    assert "Join" not in plan and "Python" not in plan


def test_ordered_scan_deduplicates_without_extra_shuffle(spark, sample_dir, plan_of):
    assert (
        plan_of(audits.out_of_order_records(spark, sample_dir)).count("Exchange") == 1
    )


def _load_versions(spark, data_dir):
    return build_version_history(*read_tables(spark, data_dir, "staged_records"))


@pytest.mark.parametrize(
    "query",
    [batching.microbatch_by_size, _load_versions, history.change_feed_before_after],
)
def test_sliced_scan_computes_input_once(
    spark, sample_dir, as_if_large, plan_of, query
):
    result_df = query(spark, sample_dir)
    result_df.collect()
    final_plan = plan_of(result_df).partition("Initial Plan")[0]
    assert "ReusedExchange" in final_plan
    assert len(re.findall("FileScan.*staged_records", final_plan)) == 1


def test_slice_assignment_uses_logarithmic_number_of_comparisons(
    spark, as_if_large, plan_of
):
    df = spark.range(5000).selectExpr("id % 2 AS key", "id AS serial")
    groups = OrderedGroups(df, ["key"], ["serial"])
    sliced_df = groups._with_slice(df)
    assert len(groups.cuts) > 50
    assert plan_of(sliced_df).count("CASE WHEN") == len(groups.cuts).bit_length()
    assert sliced_df.count() == 5000


def test_burst_tracking_shuffles_by_slice_once_per_batch(
    spark, as_if_large, plan_of, tmp_path, monkeypatch
):
    plans, original_upsert = [], UpsertTable.upsert

    def upsert_spy(table, df, *args, **kwargs):
        df.collect()
        plans.append(plan_of(df).partition("Initial Plan")[0])
        original_upsert(table, df, *args, **kwargs)

    monkeypatch.setattr(UpsertTable, "upsert", upsert_spy)
    append_rows(tmp_path, "staged_records", map(record, range(300)))
    bursts_df = track_bursts(
        stream_table(spark, tmp_path, "staged_records"), f"{tmp_path}/state"
    )
    assert_rows_equal(bursts_df, [("p", at(0), at(299), 300, False)])
    assert len(re.findall(r"- Exchange hashpartitioning\(_slice_hash", plans[0])) == 1


@pytest.mark.parametrize(
    "query",
    [
        models.write_latency_model,
        batching.key_affine_routing,
        audits.checksum_drilldown,
    ],
)
def test_job_leaves_no_temp_files_after_writing_result(
    spark, sample_dir, as_if_large, own_workspace, tmp_path, query
):
    assert query(spark, sample_dir, str(tmp_path)).collect()
    assert list(own_workspace.iterdir()) == []


def test_lag_report_aggregates_messages_before_joining_consumer_groups(spark):
    timestamp_expr = "TIMESTAMP_NTZ '2025-03-03'"
    topic_df = spark.range(500_000).selectExpr(
        "0L AS partition_id",
        "id AS msg_offset",
        "binary('x') AS msg_value",
        f"{timestamp_expr} AS published_at",
    )
    commits_df = spark.range(200).selectExpr(
        "string(id) AS consumer_group",
        "0L AS partition_id",
        "id AS msg_offset",
        f"{timestamp_expr} AS committed_at",
    )
    lag_df = offsets.compute_backlog(topic_df, commits_df)
    assert all(
        row.lag_messages == 499_999 - row.committed_offset for row in lag_df.collect()
    )
    assert 0 < spark.read.parquet(*lag_df.inputFiles()).count() < 2000


def test_carryover_for_one_worker_is_computed_across_multiple_tasks(
    spark, session_setting
):
    session_setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    slots_df = spark.range(300).filter("id % 3 > 0")
    slot_counts_df = slots_df.selectExpr(
        "0L AS worker_id", "id AS slot", "1500L AS records", "1500L AS after_tick"
    )
    carryover_rows = (
        _compute_carryover(slot_counts_df, size=1000)
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert len({row.task for row in carryover_rows}) > 1
    assert {(row.slot % 3, row.inherited, row.flushed) for row in carryover_rows} == {
        (1, 0, 1000),
        (2, 500, 1500),
    }


def test_scans_use_column_pruning_and_predicate_pushdown(spark, sample_dir, plan_of):
    assert "msg_value" not in plan_of(audits.offset_gaps(spark, sample_dir))
    assert re.search(
        r"PushedFilters: \[[^]]*IsNull\(error_code\)",
        plan_of(metrics.latency_p99_5m(spark, sample_dir)),
    )


def test_lookup_join_splits_skewed_partition(
    spark, as_if_large, session_setting, plan_of
):
    session_setting(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session_setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    facts_df = spark.range(100_000, numPartitions=8).withColumn(
        "key", F.expr("if(id % 20 = 0, id, 1)")
    )
    joined_df = lookup_join(
        facts_df, facts_df.groupBy("key").agg(F.max("id").alias("last")), "key"
    ).filter("id >= last")
    assert len(joined_df.collect()) == 5001
    assert "skew=true" in plan_of(joined_df)


def test_repartitions_only_sources_with_few_partitions(spark, plan_of):
    cores = spark.sparkContext.defaultParallelism
    assert (
        use_all_cores(spark.range(100, numPartitions=1)).rdd.getNumPartitions() == cores
    )
    assert "Exchange" not in plan_of(
        use_all_cores(spark.range(100, numPartitions=16 * cores))
    )


@pytest.fixture
def six_cores(spark, monkeypatch, session_setting) -> None:
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 6)
    session_setting("spark.sql.files.minPartitionNum", 6)


@pytest.mark.parametrize(
    ("file_rows", "is_spread"),
    [([50] * 6, False), ([5000, *[1] * 5], True), ([5000], True), ([50] * 2, True)],
)
def test_repartitions_scan_of_few_files_only_if_cores_would_be_idle(
    spark, six_cores, session_setting, plan_of, tmp_path, file_rows, is_spread
):
    session_setting("spark.sql.files.maxPartitionBytes", "64k")
    for row_count in file_rows:
        append_rows(tmp_path, "staged_records", map(record, range(row_count)))
    (records_df,) = read_tables(spark, tmp_path, "staged_records")
    assert (
        "Exchange" in plan_of(use_all_cores(records_df, read_once=True))
    ) == is_spread


def test_repartitions_source_with_few_partitions_of_unknown_size(
    spark, six_cores, plan_of
):
    assert "Exchange" in plan_of(
        use_all_cores(spark.range(100, numPartitions=6), read_once=True)
    )


def test_replication_parses_evenly_sized_files_without_shuffle(
    spark, six_cores, plan_of, tmp_path, monkeypatch
):
    plans = []

    def cached_spy(batch_df):
        plans.append(plan_of(batch_df))
        return cached(batch_df)

    for job in ("capture", "apply"):
        monkeypatch.setattr(f"wakeline.streaming.{job}.cached", cached_spy)
    # The truncated document is synthetic test data.
    edge_cases = [
        change(7, full_document='{"_id":"cut'),
        change(8, document_key=None, full_document=None),
    ]
    for index in range(6):
        append_rows(
            tmp_path,
            "change_events",
            [change(index), *edge_cases, change(9, raw_id=None, cluster_time=None)],
        )
    target = PlayersTable(spark, tmp_path / "players")
    totals = ReplicationPipeline(spark, target, tmp_path / "state").run(
        stream_table(spark, tmp_path, "change_events")
    )
    assert_rows_equal(target.read().select("id", "score"), [("p", 5), ("e0008", 0)])
    assert [
        totals[name] for name in ("events_read", "events_quarantined", "dead_letters")
    ] == [24, 6, 6]
    assert ["Exchange" in plan for plan in plans] == [False, False]


def test_concurrent_actions_finish_even_if_one_fails(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]
