"""Time spans covered by a micro-batch, used to prune reads of large history tables."""

import operator
from collections.abc import Sequence
from datetime import timedelta
from functools import reduce
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions import clock

DAY = timedelta(days=1)

# A batch covering more days than this falls back to a single span from its earliest to its latest timestamp.
_MAX_SPANS = 32


class Span(NamedTuple):
    """A time range with inclusive bounds, in epoch microseconds."""

    start: int
    end: int

    @property
    def days(self) -> range:
        return range(
            self.start // clock.duration_micros(DAY),
            self.end // clock.duration_micros(DAY) + 1,
        )


def compute_time_spans(
    df: DataFrame,
    start_col: str,
    end_col: str | None = None,
    reach: timedelta = timedelta(0),
) -> list[Span]:
    """Return spans covering every row's range from `start_col` to `end_col`, padded by `reach` on both sides.

    There is one span per start day, up to `_MAX_SPANS`, so a very late row does not pull in all the days between.
    """
    start, end = (
        clock.to_micros(F.col(name)) for name in (start_col, end_col or start_col)
    )
    bounds = F.min(start) - clock.duration_micros(reach), F.max(
        end
    ) + clock.duration_micros(reach)
    days = (
        df.groupBy(clock.period_index(F.col(start_col), DAY))
        .agg(*bounds)
        .take(_MAX_SPANS + 1)
    )
    return (
        [Span(*day[1:]) for day in days]
        if len(days) <= _MAX_SPANS
        else [Span(*df.agg(*bounds).first())]
    )


def merge_spans_by_day(spans: Sequence[Span]) -> list[Span]:
    """Merge spans that start on the same day, with the same single-span fallback as `compute_time_spans`."""
    days = [
        list(same_day)
        for _, same_day in groupby(sorted(spans), lambda span: span.days.start)
    ]
    groups = days if len(days) <= _MAX_SPANS else [spans]
    return [
        Span(min(span.start for span in group), max(span.end for span in group))
        for group in groups
    ]


def overlaps_any(start: Column, end: Column, spans: Sequence[Span]) -> Column:
    """Build a predicate for overlap with any of `spans`. Its literal bounds let Parquet scans skip row groups."""
    overlaps = (
        (start <= clock.from_micros(F.lit(span.end)))
        & (end >= clock.from_micros(F.lit(span.start)))
        for span in spans
    )
    return reduce(operator.or_, overlaps, F.lit(False))
