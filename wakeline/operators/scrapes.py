"""Rates, totals, percentiles and rollups from scraped metrics, handling counter resets and missed scrapes."""

from collections.abc import Collection, Mapping
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions import clock
from wakeline.functions.histogram import BUCKET_COLUMNS, BUCKETS, bucket_quantile
from wakeline.operators.log_metrics import LATENCY_WINDOW, RATE_WINDOW
from wakeline.plans.joins import lookup_join
from wakeline.plans.ordered import (
    SlicedWindowFunction,
    OrderedGroups,
    next_value,
    previous_value,
)
from wakeline.plans.ticks import sum_at_ticks

SERIES_KEYS = ("job", "instance", "metric", "le")

# How long a reading is forward-filled over missed scrapes.
STALENESS = timedelta(minutes=5)
ROLLUP_PERIOD = timedelta(minutes=5)

LATENCY_BUCKET_METRIC = "apply_upsert_latency_seconds_bucket"

# Dashboard panel names, keyed by source metric.
RATE_PANELS = {
    "capture_events_total": "capture_rate",
    "apply_messages_consumed_total": "consume_rate",
    "apply_batch_writes_total": "batch_write_rate",
    "process_cpu_seconds_total": "cpu_percent",
}
GAUGE_PANELS = {
    "process_resident_memory_bytes": "memory_bytes",
    "process_tasks": "tasks",
}
ERROR_PANELS = {
    "capture_publish_errors_total": "publish_errors",
    "apply_write_errors_total": "write_errors",
}


class Scrapes:
    """Time series queries over deduplicated samples with finite readings."""

    def __init__(self, samples: DataFrame):
        self._samples = samples.filter(F.abs("reading") < float("inf"))
        self._series = OrderedGroups(samples, SERIES_KEYS, ["scraped_at"])

    def _scan(
        self, condition: Column, **window_functions: SlicedWindowFunction
    ) -> DataFrame:
        df = self._samples.filter(condition).select(
            *SERIES_KEYS, "scraped_at", "reading"
        )
        return self._series.scan_distinct(
            df.withColumn("at_us", clock.to_micros(F.col("scraped_at"))),
            **window_functions,
        )

    def steps(self, condition: Column) -> DataFrame:
        """Return matching samples with the delta (`step`) from the previous sample, taken at `before_us`.

        Both are null for the first sample in a series. A decrease is treated as a counter reset to zero,
        so the delta is the new reading.
        """
        lagged = self._scan(
            condition,
            before=previous_value(F.col("reading")),
            before_us=previous_value(F.col("at_us")),
        )
        return lagged.withColumn("step", _counter_increase(F.col("before")))

    def _sum_steps(
        self,
        condition: Column,
        window: timedelta,
        sums: Mapping[str, Column],
        keys: tuple[str, ...] = (),
    ) -> DataFrame:
        """Compute `sums` at each tick over the deltas whose two samples both fall in (tick - window, tick]."""
        deltas = self.steps(condition).filter("step IS NOT NULL")
        return sum_at_ticks(
            deltas,
            F.col("at_us"),
            F.col("before_us") + clock.duration_micros(window),
            sums,
            keys,
        )

    def counter_rates(
        self, metrics: Collection[str] | None = None, window: timedelta = RATE_WINDOW
    ) -> DataFrame:
        """Return the increase and per-second rate from the window's first to last sample, per series and tick."""
        is_counter = (
            F.col("metric").isin(*metrics)
            if metrics
            else F.col("metric").endswith("_total")
        )
        sums = {
            "steps": F.lit(1),
            "increase": F.col("step"),
            "span_us": F.col("at_us") - F.col("before_us"),
        }
        keys = ("job", "instance", "metric")
        return self._sum_steps(
            is_counter & (F.col("le") == ""), window, sums, keys
        ).select(
            *keys,
            "tick",
            (F.col("steps") + 1).alias("samples"),
            "increase",
            (F.col("increase") / (F.col("span_us") / clock.MICROS_PER_SECOND)).alias(
                "rate"
            ),
        )

    def latency_p99(self, window: timedelta = LATENCY_WINDOW) -> DataFrame:
        """Estimate p99 write latency at each tick from the combined histograms of all instances.

        Buckets that missed a scrape undercount, so a running maximum keeps the cumulative counts monotonic.
        """
        upper_bound = F.col("le")
        is_bucket = (F.col("metric") == LATENCY_BUCKET_METRIC) & upper_bound.isin(
            *BUCKETS
        )
        sums = {
            name: F.when(upper_bound == label, F.col("step")).otherwise(0.0)
            for name, label in zip(BUCKET_COLUMNS, BUCKETS)
        }
        monotonic_counts = {
            name: F.greatest(*BUCKET_COLUMNS[: index + 1])
            for index, name in enumerate(BUCKET_COLUMNS)
            if index
        }
        cumulative = [F.col(name) for name in BUCKET_COLUMNS]
        observations = cumulative[-1]
        return (
            self._sum_steps(is_bucket, window, sums)
            .withColumns(monotonic_counts)
            .filter(observations > 0)
            .select(
                "tick",
                observations.alias("observations"),
                bucket_quantile(0.99, cumulative).alias("p99_seconds"),
            )
        )

    def latest_totals(
        self, metrics: Collection[str], keys: tuple[str, ...] = ("metric",)
    ) -> DataFrame:
        """Sum and count the latest non-stale reading from each series at each tick, grouped by `keys`."""
        condition = F.col("metric").isin(*metrics) & (F.col("le") == "")
        readings = self._scan(condition, next_us=next_value(F.col("at_us")))
        valid_until_us = F.least(
            "next_us", F.col("at_us") + clock.duration_micros(STALENESS)
        )
        sums = {"instances": F.lit(1), "total": F.col("reading")}
        return sum_at_ticks(readings, F.col("at_us"), valid_until_us, sums, keys)

    def rollup(
        self, period: timedelta = ROLLUP_PERIOD, after: DataFrame | None = None
    ) -> DataFrame:
        """Summarise each series per period. A counter's `increase` includes the delta crossing into the period.

        For an incremental rollup, pass earlier summaries as `after`. Samples they cover are skipped, and
        deltas resume from their last readings.
        """
        is_counter = F.col("metric").rlike(r"_(total|bucket|sum|count)\z")
        deltas = self.steps(F.lit(True))
        if after is not None:
            watermarks = after.groupBy(*SERIES_KEYS).agg(
                F.max(F.struct("last_at", "last_reading")).alias("reached")
            )
            watermark_lookup = watermarks.select(
                F.struct(*SERIES_KEYS).alias("series"), "reached"
            )
            deltas = (
                lookup_join(
                    deltas.withColumn("series", F.struct(*SERIES_KEYS)),
                    watermark_lookup,
                    "series",
                )
                .filter("reached IS NULL OR scraped_at > reached.last_at")
                .withColumn(
                    "step",
                    _counter_increase(F.coalesce("before", "reached.last_reading")),
                )
            )
        return deltas.groupBy(
            *SERIES_KEYS,
            clock.period_start(F.col("scraped_at"), period).alias("period_start"),
        ).agg(
            F.count("*").alias("samples"),
            F.min("reading").alias("min_reading"),
            F.max("reading").alias("max_reading"),
            F.avg("reading").alias("mean_reading"),
            F.max_by("reading", "scraped_at").alias("last_reading"),
            F.when(is_counter, F.coalesce(F.sum("step"), F.lit(0.0))).alias("increase"),
            F.max("scraped_at").alias("last_at"),
        )

    def panels(self) -> DataFrame:
        """Return data for the nine dashboard panels. Cross-instance panels have an empty job and instance."""

        def build_panel(
            df: DataFrame, panel_names: Mapping[str, str], value: Column
        ) -> DataFrame:
            panel_name = F.map_from_arrays(
                F.lit(list(panel_names)), F.lit(list(panel_names.values()))
            )[F.col("metric")]
            labels = [
                F.col(label) if label in df.columns else F.lit("")
                for label in ("job", "instance")
            ]
            return df.select(panel_name, *labels, "tick", value)

        scale = F.when(F.col("metric") == "process_cpu_seconds_total", 100).otherwise(1)
        p99 = self.latency_p99().withColumn("metric", F.lit(LATENCY_BUCKET_METRIC))
        panels = [
            build_panel(
                self.counter_rates(RATE_PANELS), RATE_PANELS, F.col("rate") * scale
            ),
            build_panel(
                self.latest_totals(GAUGE_PANELS, SERIES_KEYS),
                GAUGE_PANELS,
                F.col("total"),
            ),
            build_panel(self.latest_totals(ERROR_PANELS), ERROR_PANELS, F.col("total")),
            build_panel(
                p99, {LATENCY_BUCKET_METRIC: "latency_p99"}, F.col("p99_seconds")
            ),
        ]
        return reduce(DataFrame.union, panels).toDF(
            "panel", "job", "instance", "tick", "panel_value"
        )


def merge_summaries(summaries: DataFrame) -> DataFrame:
    """Merge partial `Scrapes.rollup` summaries that cover disjoint samples of the same series and period."""
    return summaries.groupBy(*SERIES_KEYS, "period_start").agg(
        F.sum("samples").alias("samples"),
        F.min("min_reading").alias("min_reading"),
        F.max("max_reading").alias("max_reading"),
        (F.sum(F.col("mean_reading") * F.col("samples")) / F.sum("samples")).alias(
            "mean_reading"
        ),
        F.max_by("last_reading", "last_at").alias("last_reading"),
        F.sum("increase").alias("increase"),
        F.max("last_at").alias("last_at"),
    )


def _counter_increase(previous_reading: Column) -> Column:
    reading = F.col("reading")
    return F.when(reading < previous_reading, reading).otherwise(
        reading - previous_reading
    )
