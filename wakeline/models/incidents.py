"""Detect incidents: periods in which a service instance deviates from its own baseline."""

import math
import statistics
from collections import deque
from collections.abc import Iterator
from datetime import timedelta
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from wakeline.functions import clock
from wakeline.operators.scrapes import ERROR_PANELS, Scrapes
from wakeline.plans.evaluation import materialize
from wakeline.plans.intervals import with_session_start
from wakeline.plans.ordered import OrderedGroups, next_value

THROUGHPUT_METRICS = ("capture_events_total", "apply_messages_consumed_total")
LATENCY_SUM = "apply_upsert_latency_seconds_sum"
LATENCY_COUNT = "apply_upsert_latency_seconds_count"

_INSTANCE_KEYS = ("job", "instance")
_MINUTE = timedelta(minutes=1)
# The interquartile range of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349
# Minimum spreads for very stable signals: this fraction of the baseline, and one error per minute.
_MIN_RELATIVE_SPREAD = 0.05
_MIN_ERROR_SPREAD = 1 / 60
# The baseline is seeded from a warm-up period, then follows a rolling window of non-anomalous minutes. An anomaly
# that lasts six hours becomes the new baseline.
_OPENING_MINUTES = 15
_REMEMBERED_MINUTES = 60
_LASTING_MINUTES = 360


def compute_minute_signals(samples: DataFrame) -> DataFrame:
    """Compute per-second throughput and error rates, and mean write latency, for each instance and `minute`.

    Deltas across a counter reset are excluded, because an unknown part of the increase was lost in the restart.
    """

    def increase(*metrics: str) -> Column:
        return F.sum(F.when(F.col("metric").isin(*metrics), F.col("step")))

    def rate(*metrics: str) -> Column:
        elapsed_us = F.sum(
            F.when(F.col("metric").isin(*metrics), F.col("at_us") - F.col("before_us"))
        )
        return increase(*metrics) / elapsed_us * clock.MICROS_PER_SECOND

    signals = {
        "throughput": rate(*THROUGHPUT_METRICS),
        "errors": rate(*ERROR_PANELS),
        "latency": F.try_divide(increase(LATENCY_SUM), increase(LATENCY_COUNT)),
    }
    is_monitored = F.col("metric").isin(
        *THROUGHPUT_METRICS, *ERROR_PANELS, LATENCY_SUM, LATENCY_COUNT
    )
    return (
        Scrapes(samples)
        .steps(is_monitored & (F.col("le") == ""))
        .where("reading >= before")
        .groupBy(
            *_INSTANCE_KEYS,
            clock.period_start(F.col("scraped_at"), _MINUTE).alias("minute"),
        )
        .agg(*(value.alias(name) for name, value in signals.items()))
        .unpivot([*_INSTANCE_KEYS, "minute"], list(signals), "signal", "observed")
        .where("observed IS NOT NULL")
    )


def find_incidents(
    samples: DataFrame, threshold: float = 5.0, gap: timedelta = timedelta(minutes=2)
) -> DataFrame:
    """Return one row per period in which an instance has no readings or a robust z-score reaching `threshold`.

    Throughput is flagged in both directions, latency and errors only when high. Each incident lists all its
    `symptoms` and the worst one's signal, values and `severity` (absolute z-score, or minutes for a scrape gap).
    """
    anomalies = _find_anomalies(compute_minute_signals(samples), threshold).withColumn(
        "until", F.col("minute")
    )
    symptoms = materialize(
        anomalies.unionByName(
            _find_scrape_gaps(samples, gap), allowMissingColumns=True
        ),
        "symptoms",
    )
    return (
        with_session_start(symptoms, _INSTANCE_KEYS, ["minute"], gap, until="until")
        .groupBy(*_INSTANCE_KEYS, F.col("session_start").alias("started_at"))
        .agg(
            clock.add_micros(F.max("until"), clock.duration_micros(_MINUTE)).alias(
                "ended_at"
            ),
            F.array_join(F.sort_array(F.collect_set("symptom")), ",").alias("symptoms"),
            F.max(
                F.struct(
                    "severity",
                    F.col("signal").alias("worst_signal"),
                    "observed",
                    "normal",
                )
            ).alias("worst"),
        )
        .select(*_INSTANCE_KEYS, "started_at", "ended_at", "symptoms", "worst.*")
    )


def _find_anomalies(signals: DataFrame, threshold: float) -> DataFrame:
    """Return the anomalous minutes with their baseline (`normal`), `severity` and `symptom`.

    The baseline depends on which earlier minutes were anomalous, so each instance's signal is processed
    sequentially. It has one row per minute regardless of traffic, and the baseline window holds an hour of them.
    """
    schema = signals.withColumns(
        {"normal": F.lit(0.0), "severity": F.lit(0.0), "symptom": F.lit("")}
    ).schema
    series_keys = (*_INSTANCE_KEYS, "signal")

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        anomalies = chain.from_iterable(
            _detect_signal_anomalies(series, threshold)
            for _, series in groupby(rows, itemgetter(*series_keys))
        )
        while chunk := list(islice(anomalies, 10_000)):
            yield pa.RecordBatch.from_pylist(chunk, to_arrow_schema(schema))

    return (
        signals.repartition(*series_keys)
        .sortWithinPartitions(*series_keys, "minute")
        .mapInArrow(process_partition, schema)
    )


def _detect_signal_anomalies(rows: Iterator[dict], threshold: float) -> Iterator[dict]:
    """Yield the anomalous minutes of one signal. After warm-up, they enter the baseline only if they persist."""
    warmup_rows = list(islice(rows, _OPENING_MINUTES))
    baseline_window = deque(
        (row["observed"] for row in warmup_rows), _REMEMBERED_MINUTES
    )
    consecutive_anomalies: list[float] = []
    for row in chain(warmup_rows, rows):
        baseline, z_score = _compute_robust_z_score(
            row["signal"], row["observed"], baseline_window
        )
        if z_score >= threshold or (
            -z_score >= threshold and row["signal"] == "throughput"
        ):
            symptom = row["signal"] + ("_high" if z_score > 0 else "_low")
            yield row | {
                "normal": baseline,
                "severity": abs(z_score),
                "symptom": symptom,
            }
            consecutive_anomalies.append(row["observed"])
            if len(consecutive_anomalies) == _LASTING_MINUTES:
                baseline_window.extend(consecutive_anomalies)
                consecutive_anomalies.clear()
        else:
            baseline_window.append(row["observed"])
            consecutive_anomalies.clear()


def _compute_robust_z_score(
    signal: str, observed: float, baseline_window: deque[float]
) -> tuple[float, float]:
    """Return the median of `baseline_window` and the IQR-based z-score of `observed`."""
    q1, median, q3 = (
        statistics.quantiles(baseline_window)
        if len(baseline_window) > 1
        else 3 * [baseline_window[0]]
    )
    min_spread = max(
        abs(median) * _MIN_RELATIVE_SPREAD,
        0 if signal == "latency" else _MIN_ERROR_SPREAD,
    )
    spread = max((q3 - q1) / _IQR_PER_STDDEV, min_spread)
    if signal == "throughput" and observed == 0 and q1 > 0:
        # Cap the spread at the Poisson standard deviation so that bursty load cannot mask zero throughput.
        spread = min(spread, math.sqrt(median / _MINUTE.seconds))
    return median, (observed - median) / spread if spread else 0.0


def _find_scrape_gaps(samples: DataFrame, gap: timedelta) -> DataFrame:
    """Find periods longer than `gap` with no readings from an instance, up to the last minute of any instance."""
    minute = clock.period_start(F.col("scraped_at"), _MINUTE).alias("heard")
    minute_us = clock.duration_micros(_MINUTE)
    scraped_minutes = materialize(
        samples.where("reading IS NOT NULL").select(*_INSTANCE_KEYS, minute).distinct(),
        "heard-minutes",
    )
    gap_end = F.coalesce(
        clock.add_micros(F.col("next"), -minute_us),
        scraped_minutes.select(F.max("heard")).scalar(),
    )
    return (
        OrderedGroups(scraped_minutes, _INSTANCE_KEYS, ["heard"])
        .scan(scraped_minutes, next=next_value(F.col("heard")))
        .withColumn("until", gap_end)
        .select(
            *_INSTANCE_KEYS,
            clock.add_micros(F.col("heard"), minute_us).alias("minute"),
            "until",
            F.lit("scrapes").alias("signal"),
            F.lit("silent").alias("symptom"),
            (clock.micros_between(F.col("heard"), F.col("until")) / minute_us).alias(
                "severity"
            ),
        )
        .where(F.col("severity") > gap / _MINUTE)
    )
