"""Skew-tolerant window functions.

`Window.partitionBy(key)` processes a whole group in one task, and a single player, worker or topic partition
can account for a third of all rows. `OrderedGroups` splits skewed groups into contiguous slices at sampled
boundaries, evaluates the window within each slice, and combines the results using one summary row per slice.
Other groups are not split, and if no group is skewed the plan is a plain window.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

# Inputs up to this many rows fit in a single task, so they skip sampling.
SMALL_INPUT_SETTING = "spark.wakeline.smallInputRows"
SMALL_INPUT_ROWS = 200_000

_ADAPTIVE_PARTITIONS_SETTING = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)
_SLICES_PER_PARTITION = 8
_SAMPLES_PER_SLICE = 16
# Caps the sample size, the number of boundaries and the broadcast summaries, regardless of input size.
_MAX_SLICES = 65_536

_SLICE, _SLICE_HASH = "_slice", "_slice_hash"


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function that can be evaluated per slice and combined across slices.

    `within_slice` evaluates the function on one slice. `slice_summary` aggregates a slice, `from_other_slices`
    derives each slice's carry-over value from its group's summaries, and `combine` merges that value into a
    row's slice-local result.
    """

    within_slice: Callable[[WindowSpec], Column]
    slice_summary: Callable[[Column], Column]
    from_other_slices: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]
    ignores_copies: bool = True


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def running_sum(value: Column) -> SlicedWindowFunction:
    """Compute the cumulative sum of a non-null `value`, including the current row."""
    return SlicedWindowFunction(
        lambda window: F.sum(value).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ),
        lambda sort_key: F.sum(value),
        lambda summary, window: F.sum(summary).over(_preceding_frame(window)),
        lambda local, carry_over: local + F.coalesce(carry_over, F.lit(0)),
        ignores_copies=False,
    )


def row_number() -> SlicedWindowFunction:
    """Compute the 1-based row number within the group, as a long."""
    return running_sum(F.lit(1))


def group_sum(value: Column) -> SlicedWindowFunction:
    """Compute the sum of `value` over the whole group."""
    return SlicedWindowFunction(
        lambda window: F.sum(value).over(_unbounded_frame(window)),
        lambda sort_key: F.sum(value),
        lambda summary, window: F.sum(summary).over(_unbounded_frame(window)),
        lambda local, carry_over: F.coalesce(carry_over, local),
        ignores_copies=False,
    )


def running_max(value: Column) -> SlicedWindowFunction:
    """Compute the cumulative maximum of `value`, including the current row and its ties."""
    return SlicedWindowFunction(
        lambda window: F.max(value).over(window),
        lambda sort_key: F.max(value),
        lambda summary, window: F.max(summary).over(_preceding_frame(window)),
        F.greatest,
    )


def max_before(value: Column) -> SlicedWindowFunction:
    """Compute the maximum of `value` over the preceding rows."""
    return SlicedWindowFunction(
        lambda window: F.max(value).over(_preceding_frame(window)),
        lambda sort_key: F.max(value),
        lambda summary, window: F.max(summary).over(_preceding_frame(window)),
        F.greatest,
    )


def previous_value(value: Column) -> SlicedWindowFunction:
    """Get the last non-null `value` before the current row."""
    return SlicedWindowFunction(
        lambda window: F.last(value, ignorenulls=True).over(_preceding_frame(window)),
        lambda sort_key: F.max_by(value, F.when(value.isNotNull(), sort_key)),
        lambda summary, window: F.last(summary, ignorenulls=True).over(
            _preceding_frame(window)
        ),
        F.coalesce,
    )


def next_value(value: Column) -> SlicedWindowFunction:
    """Get `value` from the next row. `value` must be non-null."""
    return SlicedWindowFunction(
        lambda window: F.lead(value).over(window),
        lambda sort_key: F.min_by(value, sort_key),
        lambda summary, window: F.lead(summary).over(window),
        F.coalesce,
    )


def _compute_slice_count(spark: SparkSession, row_count: int) -> int:
    """Return the slice count: several per shuffle partition the input can fill, or 0 if it fits in one task."""
    rows_per_task = max(
        int(spark.conf.get(SMALL_INPUT_SETTING, str(SMALL_INPUT_ROWS))), 1
    )
    if row_count <= rows_per_task:
        return 0
    partitions = spark.conf.get(_ADAPTIVE_PARTITIONS_SETTING, None) or spark.conf.get(
        "spark.sql.shuffle.partitions"
    )
    return min(
        _SLICES_PER_PARTITION
        * min(int(partitions), math.ceil(row_count / rows_per_task)),
        _MAX_SLICES,
    )


def _repartition_by_slice(sliced_df: DataFrame) -> DataFrame:
    """Repartition by slice so that the window and the slice summaries share one shuffle.

    Spark reuses an exchange only if it is identical in both branches, but predicate pushdown and column pruning
    would make them differ. Packing each row into an array blocks both optimizations.

    The array is never empty, but must still be expanded with `inline_outer`. Otherwise Spark infers a filter on its
    size and inlines the binary search for the slice into it. That expression doubles at every step, making the
    per-row cost linear in the number of boundaries.
    """
    packed_row = F.array(
        F.struct(*(name for name in sliced_df.columns if name != _SLICE_HASH))
    )
    shuffled_df = sliced_df.select(_SLICE_HASH, packed_row.alias("_row")).repartition(
        _SLICE_HASH
    )
    return shuffled_df.select(F.inline_outer("_row"), _SLICE_HASH)


class OrderedGroups:
    """A window partitioned by `keys` and sorted by `order` (ascending, nulls first) that splits skewed groups.

    Slice boundaries are sampled from `reference_df`. They affect only load balancing, never the result, so
    `reference_df` may be the raw table that the scanned rows derive from. Without keys, all rows form one group.
    """

    def __init__(
        self, reference_df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ):
        self.keys, self.order = list(keys), list(order)
        self._key_hash = f"xxhash64({', '.join(self.keys) or 0})"
        self.cuts = self._sample_cuts(reference_df.select(*keys, *order))
        self._is_flooded = len(set(self.cuts)) < len(self.cuts)

    def scan(self, df: DataFrame, **measures: SlicedWindowFunction) -> DataFrame:
        """Add one column per window function in `measures`.

        The result keeps two helper columns so that later scans by this instance avoid another shuffle.
        """
        sliced_df = self._with_slice(df)
        return self._measure(sliced_df, sliced_df, measures)

    def scan_distinct(
        self, df: DataFrame, **measures: SlicedWindowFunction
    ) -> DataFrame:
        """Deduplicate and scan, like `scan(df.distinct())`. The last order column must identify a row in its group.

        The window's sort makes duplicates adjacent, so deduplication needs no extra shuffle unless one row has
        enough duplicates to fill a slice.
        """
        if self._is_flooded:
            return self.scan(df.distinct(), **measures)
        sliced_df = self._with_slice(df)
        row_id = F.col(self.order[-1])
        is_duplicate = F.lag(row_id).over(self._slice_window()) == row_id
        deduped_df = (
            sliced_df.withColumn("_is_copy", is_duplicate)
            .filter("_is_copy IS NOT TRUE")
            .drop("_is_copy")
        )
        summary_input = (
            sliced_df
            if all(func.ignores_copies for func in measures.values())
            else deduped_df
        )
        return self._measure(deduped_df, summary_input, measures)

    def without_flood(self, df: DataFrame) -> DataFrame:
        """Deduplicate if one row has enough duplicates to fill a slice, since no boundary can separate them."""
        return df.distinct() if self._is_flooded else df

    def _sample_cuts(self, sort_keys_df: DataFrame) -> list[Row]:
        """Sample sorted, evenly spaced slice boundaries in each group that would fill half a shuffle partition."""
        row_count = sort_keys_df.count()
        slice_count = _compute_slice_count(sort_keys_df.sparkSession, row_count)
        if not slice_count:
            return []
        window = Window.partitionBy(*self.keys).orderBy(*self.order)
        is_skewed = (
            F.count("*").over(_unbounded_frame(window))
            >= _SAMPLES_PER_SLICE * _SLICES_PER_PARTITION // 2
        )
        sort_key_json = F.to_json(
            F.struct(*sort_keys_df.columns),
            {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"},
        )
        return (
            sort_keys_df.sample(
                min(1.0, slice_count * _SAMPLES_PER_SLICE / row_count), seed=0
            )
            .withColumn(
                "_is_cut",
                is_skewed & (F.row_number().over(window) % _SAMPLES_PER_SLICE == 0),
            )
            .filter("_is_cut")
            .orderBy(*sort_keys_df.columns)
            .limit(_MAX_SLICES)
            .select(
                sort_key_json.alias("position"),
                F.expr(self._key_hash).alias("key_hash"),
            )
            .collect()
        )

    def _slice_window(self) -> WindowSpec:
        # The hash comes first because sorting by a number is much faster than sorting by ids with a common prefix.
        return Window.partitionBy(_SLICE_HASH, _SLICE, *self.keys).orderBy(*self.order)

    def _with_slice(self, df: DataFrame) -> DataFrame:
        """Add each row's slice index (boundaries at or before it) by binary search, one projection per step."""
        if _SLICE in df.columns:
            return df
        columns = [*self.keys, *self.order]
        sort_key = F.struct(*columns)
        pivots_schema = ArrayType(StructType([df.schema[name] for name in columns]))
        df = df.withColumn(_SLICE, F.lit(0))
        for level in reversed(range(len(self.cuts).bit_length())):
            pivots = ",".join(
                boundary.position
                for boundary in self.cuts[2**level - 1 :: 2 ** (level + 1)]
            )
            pivot = F.get(
                F.from_json(F.lit(f"[{pivots}]"), pivots_schema), F.col(_SLICE)
            )
            df = df.withColumn(
                _SLICE, F.col(_SLICE) * 2 + F.when(pivot <= sort_key, 1).otherwise(0)
            )
        hashed_df = df.withColumn(_SLICE_HASH, F.xxhash64(*self.keys, _SLICE))
        return _repartition_by_slice(hashed_df) if self.cuts else hashed_df

    def _measure(
        self,
        df: DataFrame,
        summary_input: DataFrame,
        measures: dict[str, SlicedWindowFunction],
    ) -> DataFrame:
        window = self._slice_window()
        windowed_df = df.withColumns(
            {name: func.within_slice(window) for name, func in measures.items()}
        )
        if not self.cuts:
            return windowed_df
        combined_columns = {
            name: func.combine(F.col(name), F.col("_carried")[name])
            for name, func in measures.items()
        }
        return (
            windowed_df.withColumn("_address", F.struct(*self.keys, _SLICE))
            .join(
                F.broadcast(self._carried(summary_input, measures)), "_address", "left"
            )
            .withColumns(combined_columns)
            .drop("_address", "_carried")
        )

    def _carried(
        self, sliced_df: DataFrame, measures: dict[str, SlicedWindowFunction]
    ) -> DataFrame:
        """Compute the carry-over values for each slice of a split group, at most two rows per boundary."""
        skewed_hashes = ",".join(
            f"{key_hash}L"
            for key_hash in sorted({boundary.key_hash for boundary in self.cuts})
        )
        sort_key = F.struct(*self.order)
        window = Window.partitionBy(*self.keys).orderBy(_SLICE)
        carry_overs = [
            func.from_other_slices(F.col(name), window).alias(name)
            for name, func in measures.items()
        ]
        return (
            sliced_df.filter(f"{self._key_hash} IN ({skewed_hashes})")
            .groupBy(_SLICE, *self.keys)
            .agg(
                *(
                    func.slice_summary(sort_key).alias(name)
                    for name, func in measures.items()
                )
            )
            .select(
                F.struct(*self.keys, _SLICE).alias("_address"),
                F.struct(*carry_overs).alias("_carried"),
            )
        )
