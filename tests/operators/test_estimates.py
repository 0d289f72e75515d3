"""Compare estimates with exact values on inputs large enough for the sketches to be approximate."""

import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_rows_equal
from wakeline.jobs import exports
from wakeline.operators import reconciliation, sketches


def _create_deliveries_df(spark, count: int, *columns: str):
    """Create `count` deliveries and duplicate every third one. `columns` can refer to the row index as `n`."""
    df = spark.range(count).toDF("n").selectExpr("n AS delivery_id", *columns)
    return df.union(df.filter("delivery_id % 3 = 0"))


def test_estimates_distinct_players_from_incrementally_stored_sketches(spark, tmp_path):
    days, players_per_day = [1, 2, 7, 8, 20], 30_000
    day_expr = f"array{tuple(days)}[int(n DIV {players_per_day})]"
    records_df = _create_deliveries_df(
        spark,
        len(days) * players_per_day,
        f"string({day_expr} * 10000 + n % {players_per_day}) AS id",
        f"make_timestamp_ntz(2025, 3, {day_expr}, 23, 59, 59) AS received_at",
    )
    exports.update_player_sketches(
        records_df.filter("day(received_at) <= 7"), str(tmp_path)
    )
    sketches_df = exports.update_player_sketches(
        records_df.filter("day(received_at) >= 7"), str(tmp_path)
    )
    estimates = sketches.estimate_distinct_players(sketches_df).collect()

    def count_players(first_day: int, last_day: int) -> int:
        return len(
            {
                day * 10_000 + n
                for day in days
                if first_day <= day <= last_day
                for n in range(players_per_day)
            }
        )

    assert [row[:2] for row in estimates] == [
        (date(2025, 3, day), players_per_day) for day in days
    ]
    for day_expr, row in zip(days, estimates):
        assert row[2:] == pytest.approx(
            (
                count_players(day_expr, day_expr),
                count_players(day_expr - 6, day_expr),
                count_players(1, day_expr),
            ),
            rel=0.05,
        )


def test_lag_quantiles_are_within_rank_error_and_exclude_missing_source_timestamps(
    spark,
):
    count = 100_000
    records_df = _create_deliveries_df(
        spark,
        count + 500,
        "0L AS partition_id",
        f"if(n < {count}, TIMESTAMP_NTZ '2025-03-09', TIMESTAMP_NTZ '1970-01-01') AS cdc_timestamp",
        "timestampadd(MILLISECOND, n - 60000, TIMESTAMP_NTZ '2025-03-09') AS received_at",
    )
    rows = sketches.estimate_lag_quantiles(records_df).collect()
    assert [(row.percent, row.records) for row in rows] == [
        (50, count),
        (90, count),
        (99, count),
    ]
    assert [row.lag_seconds for row in rows] == pytest.approx(
        [-10, 30, 39], abs=0.002 * count / 1000
    )


@pytest.mark.parametrize("copies_of_one_row", [0, 2_000_000])
def test_hot_key_detection_ignores_duplicates(spark, copies_of_one_row):
    player_id_expr = "if(n % 100 < 30, 'hot', if(n % 100 = 30, '', if(n % 300 = 33, 'warm', string(n))))"
    duplicates_df = spark.range(copies_of_one_row).selectExpr("99L", "'99'")
    records_df = (
        _create_deliveries_df(spark, 90_000, f"{player_id_expr} AS id")
        .union(duplicates_df)
        .repartition(2)
    )
    assert_rows_equal(
        sketches.find_hot_keys(records_df), [("hot", 27_000, 90_000), ("", 900, 90_000)]
    )


def _create_source_and_target(spark, count: int, drift_condition: str):
    columns = (
        "'ann' AS username",
        "1 AS level",
        "id AS score",
        "timestamp_ntz '2025-03-01' AS created_at",
    )
    source_df = (
        spark.range(count)
        .selectExpr("string(id) AS id", *columns)
        .withColumn("updated_at", F.col("created_at"))
    )
    target_df = source_df.selectExpr(
        "*", "'insert' AS cdc_operation", "created_at AS cdc_timestamp"
    )
    return source_df, target_df.withColumn(
        "level", F.expr(f"if({drift_condition}, 2, 1)")
    )


def test_sampling_estimates_drift_using_same_keys_in_source_and_target(spark):
    count = 50_000
    source_df, target_df = _create_source_and_target(spark, count, "score % 5 = 0")
    findings_df = reconciliation.compare_sample(source_df, target_df, 0.1)
    assert {row.finding for row in findings_df.collect()} == {None, "differs"}
    (estimate,) = reconciliation.estimate_drift(
        findings_df, source_df, target_df
    ).collect()
    assert estimate.population == count
    assert estimate.sampled == pytest.approx(
        count / 10, abs=5 * math.sqrt(0.09 * count)
    )
    assert estimate.drift_share == pytest.approx(
        0.2, abs=5 * math.sqrt(0.16 / estimate.sampled)
    )


def test_checksum_drilldown_isolates_single_mismatched_row(spark):
    source_df, target_df = _create_source_and_target(spark, 400_000, "score = 4711")
    ranges = reconciliation.compare_range_checksums(
        source_df, target_df, leaf_rows=1
    ).collect()
    digest = spark.range(1).select(F.sha2(F.lit("4711"), 256)).first()[0]
    (leaf,) = [row for row in ranges if row.differs and not row.is_split]
    assert digest.startswith(leaf.prefix) and len(leaf.prefix) > 4
    assert {row.prefix[:-1] for row in ranges} == {
        digest[:length] for length in range(len(leaf.prefix))
    }
