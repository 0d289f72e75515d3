"""Evaluate the models on holdout days excluded from training."""

from datetime import date, datetime
from random import Random

import numpy as np
import pytest
from pyspark.ml.regression import GeneralizedLinearRegressionModel
from pyspark.sql import functions as F

from tests.support.compare import assert_rows_equal
from tests.support.rows import at, create_df, record, sample
from wakeline.models import batch_writes, change_volume, incidents
from wakeline.models.reports import get_latest_report
from wakeline.queries import models
from wakeline.schemas import BATCH_WRITES, METRIC_SAMPLES, STAGED_RECORDS
from wakeline.sources.tables import read_tables

TRAIN_CUTOFF = datetime(2025, 3, 9)
HOLDOUT_FILTER = "started_at >= TIMESTAMP_NTZ '2025-03-09'"


@pytest.fixture
def logs(spark, data_root):
    return read_tables(
        spark, str(data_root / "sf0.1"), "batch_writes", "staged_records"
    )


def test_latency_model_beats_median_baseline_without_leakage(spark, logs, tmp_path):
    batches, records = logs
    predicted = batch_writes.train_latency_model(
        batches, records, TRAIN_CUTOFF, str(tmp_path)
    ).toPandas()
    report = get_latest_report(spark, str(tmp_path))
    mean_log_error = np.abs(
        np.log(predicted.predicted_seconds / predicted.actual_seconds)
    ).mean()
    assert report["mean_log_error"] == pytest.approx(mean_log_error)
    assert mean_log_error < 0.85 * report["baseline_mean_log_error"]
    assert GeneralizedLinearRegressionModel.load(report["model"]).numFeatures > 0

    perturbed_df = batches.withColumn(
        "latency_us", F.expr(f"latency_us * if({HOLDOUT_FILTER}, 100, 1)")
    )
    rerun_df = batch_writes.train_latency_model(
        perturbed_df, records, TRAIN_CUTOFF, f"{tmp_path}/again"
    )
    assert_rows_equal(
        rerun_df.select("batch_id", "predicted_seconds"),
        zip(predicted.batch_id, predicted.predicted_seconds),
    )


def test_failure_model_meets_auc_and_calibration_targets_without_leakage(
    spark, logs, tmp_path
):
    batches, records = logs
    predicted = batch_writes.train_failure_model(
        batches, records, TRAIN_CUTOFF, str(tmp_path)
    ).toPandas()
    num_failed = predicted.failed.sum()
    num_succeeded = (~predicted.failed).sum()
    auc = (
        predicted.failure_risk.rank()[predicted.failed].mean() - (num_failed + 1) / 2
    ) / num_succeeded
    assert auc > 0.7
    assert get_latest_report(spark, str(tmp_path))["area_under_roc"] == pytest.approx(
        auc, abs=1e-12
    )
    assert 0.5 < predicted.failure_risk.mean() / predicted.failed.mean() < 2

    perturbed_df = batches.withColumn(
        "error_code", F.expr(f"if({HOLDOUT_FILTER}, 'timeout', error_code)")
    )
    rerun_df = batch_writes.train_failure_model(
        perturbed_df, records, TRAIN_CUTOFF, f"{tmp_path}/again"
    )
    assert_rows_equal(
        rerun_df.select("batch_id", "failure_risk"),
        zip(predicted.batch_id, predicted.failure_risk),
    )


def test_predictions_are_per_worker_and_neutral_for_unseen_workers(spark, tmp_path):
    profiles = [
        (5, 10_000, None),
        (133, 1_000_000, None),
        (133, 1, "timeout"),
        (5, 10_000, None),
        (133, 1_000_000, None),
    ]
    batches = [
        (n, profiles[n % 5][0], at(-86_400), *profiles[n % 5][1:]) for n in range(1000)
    ]
    batches += [(1000 + worker, worker, at(0), 1, None) for worker in (5, 133, 261)]
    tables = create_df(spark, BATCH_WRITES, batches), create_df(
        spark, STAGED_RECORDS, [record(row[0]) for row in batches]
    )

    latencies = batch_writes.train_latency_model(
        *tables, TRAIN_CUTOFF, f"{tmp_path}/latency"
    ).orderBy("batch_id")
    assert [row.predicted_seconds for row in latencies.collect()] == pytest.approx(
        [0.01, 1, 0.1], rel=0.05
    )
    assert (
        spark.read.parquet(
            get_latest_report(spark, f"{tmp_path}/latency")["worker_effects"]
        ).count()
        == 2
    )
    risks = batch_writes.train_failure_model(
        *tables, TRAIN_CUTOFF, f"{tmp_path}/failure"
    ).orderBy("batch_id")
    healthy_risk, flaky_risk, unseen_risk = (
        row.failure_risk for row in risks.collect()
    )
    assert healthy_risk < unseen_risk < flaky_risk == pytest.approx(1 / 3, abs=0.03)


def test_predictions_stay_in_range_on_small_edge_case_dataset(spark, awkward_dir):
    latencies = [
        row.predicted_seconds
        for row in models.write_latency_model(spark, awkward_dir).collect()
    ]
    risks = [
        row.failure_risk
        for row in models.predict_write_failures(spark, awkward_dir).collect()
    ]
    assert latencies and all(0 < seconds < float("inf") for seconds in latencies)
    assert risks and all(0 <= risk <= 1 for risk in risks)


def test_forecast_beats_median_baseline_without_leakage(spark, logs, tmp_path):
    _, records = logs
    day = date(2025, 3, 10)
    forecast_df = change_volume.forecast_day(records, day, str(tmp_path))
    mae = np.mean(
        [abs(row.forecast_events - row.actual_events) for row in forecast_df.collect()]
    )
    report = get_latest_report(spark, str(tmp_path))
    assert report["mean_absolute_error"] == pytest.approx(mae)
    assert mae < 0.8 * report["baseline_mean_absolute_error"]

    rerun_df = change_volume.forecast_day(
        records.where(F.col("cdc_timestamp") < day), day, f"{tmp_path}/blind"
    )
    assert_rows_equal(
        rerun_df,
        [(row.hour_start, 0, row.forecast_events) for row in forecast_df.collect()],
    )


def test_detects_injected_incidents_and_ignores_counter_resets(spark):
    rng, rows = Random(0), []
    for instance, throughput in (("fast", 500), ("slow", 50)):
        consumed = errors = latency_sum = writes = 0.0
        for scrape_time in range(0, 3600, 10):
            in_incident = 1200 <= scrape_time < 1380
            consumed += (
                0
                if in_incident and instance == "fast"
                else throughput * rng.uniform(0.9, 1.1)
            )
            errors += 5 * (in_incident and instance == "slow")
            latency_sum += (
                3 if in_incident and instance == "slow" else 0.02
            ) * rng.uniform(0.9, 1.1)
            writes += 1
            readings = {
                "apply_messages_consumed_total": consumed,
                "apply_write_errors_total": errors,
                "apply_upsert_latency_seconds_sum": latency_sum,
                "apply_upsert_latency_seconds_count": writes,
            }
            rows += [
                sample(scrape_time, metric, reading, instance=instance)
                for metric, reading in readings.items()
            ]
            if scrape_time == 2400:
                consumed = errors = latency_sum = writes = 0.0
    incidents_df = incidents.find_incidents(create_df(spark, METRIC_SAMPLES, rows))
    assert_rows_equal(
        incidents_df.select("instance", "started_at", "ended_at", "symptoms"),
        [
            ("fast", at(1200), at(1380), "throughput_low"),
            ("slow", at(1200), at(1380), "errors_high,latency_high"),
        ],
    )


def test_reports_one_incident_per_stall_scrape_gap_or_dead_instance(spark):
    rng = Random(0)
    rows = []
    start = 3 * 3600
    end = 8 * 3600
    stalls = {"3 minutes": 180, "60 minutes": 3600, "120 minutes": 7200}
    scrape_gaps = {"gap": 1800, "dead": end - start}
    for instance in (*stalls, *scrape_gaps, "restarted"):
        consumed = 0.0
        for scrape_time in range(0, end, 30):
            consumed += (
                0
                if 0 <= scrape_time - start < stalls.get(instance, 0)
                else rng.uniform(900, 1100)
            )
            consumed *= (instance, scrape_time) != ("restarted", start)
            if not 0 <= scrape_time - start < scrape_gaps.get(instance, 0):
                rows.append(
                    sample(
                        scrape_time,
                        "apply_messages_consumed_total",
                        consumed,
                        instance=instance,
                    )
                )
    incidents_df = incidents.find_incidents(create_df(spark, METRIC_SAMPLES, rows))
    expected = [
        (instance, at(start), at(start + duration), symptom)
        for durations, symptom in ((stalls, "throughput_low"), (scrape_gaps, "silent"))
        for instance, duration in durations.items()
    ]
    assert_rows_equal(
        incidents_df.select("instance", "started_at", "ended_at", "symptoms"), expected
    )
