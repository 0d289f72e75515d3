"""Write latency histogram buckets and quantile estimation."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from wakeline.functions.clock import MICROS_PER_SECOND

# Inclusive upper bounds of the latency buckets in seconds, formatted as in the metric's `le` label.
BUCKETS = (
    "0.005",
    "0.01",
    "0.025",
    "0.05",
    "0.1",
    "0.25",
    "0.5",
    "1",
    "2.5",
    "5",
    "10",
    "+Inf",
)
_FINITE_BUCKETS = BUCKETS[:-1]

# One column name per bucket, for wide-format DataFrames with one histogram per row.
BUCKET_COLUMNS = tuple(f"bucket_{index}" for index in range(len(BUCKETS)))


def cumulative_bucket_flags(latency_us: Column) -> dict[str, Column]:
    """Map each bucket column to 1 if the latency is at or below the bucket's upper bound, else 0."""
    bucket_flags = [
        latency_us <= int(Decimal(bound) * MICROS_PER_SECOND)
        for bound in _FINITE_BUCKETS
    ]
    return {
        name: flag.cast("bigint")
        for name, flag in zip(BUCKET_COLUMNS, [*bucket_flags, F.lit(True)])
    }


def bucket_quantile(quantile: float, cumulative_counts: Sequence[Column]) -> Column:
    """Estimate a latency quantile in seconds from cumulative bucket counts.

    Interpolates linearly within the first bucket whose cumulative count reaches the target rank. A quantile
    in the +Inf bucket is reported as the largest finite bound. The histogram must not be empty.
    """
    rank = cumulative_counts[-1] * quantile
    bounds = [0.0, *map(float, _FINITE_BUCKETS)]
    counts = [F.lit(0), *cumulative_counts]
    bucket_estimates = [
        F.when(
            upper_count >= rank,
            lower
            + (upper - lower) * (rank - lower_count) / (upper_count - lower_count),
        )
        for lower, upper, lower_count, upper_count in zip(
            bounds, bounds[1:], counts, counts[1:]
        )
    ]
    return F.coalesce(*bucket_estimates, F.lit(bounds[-1]))
