"""Aggregations that minimise shuffle size through map-side partial aggregation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BLOCK_BITS = 6


def aggregate_by_text(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Run `groupBy(*keys).agg(*aggregates)`, tuned for Spark's sort-based aggregation of structs and strings.

    Spark's sort is fast only when the eight-byte key prefixes differ, and most player and event ids share
    a prefix. A hash of the keys is therefore used as the leading grouping column.
    """
    return (
        df.groupBy(F.xxhash64(*keys).alias("_key_hash"), *keys)
        .agg(*aggregates)
        .drop("_key_hash")
    )


def build_bitmaps(
    df: DataFrame, keys: Sequence[str], value_col: str, *extra_aggregates: Column
) -> DataFrame:
    """Encode each group's distinct longs in `value_col` as one bitmap (`bits`) per `block` of 64 values.

    Sequential values stored near each other share a block, so they are shuffled as one row where
    `distinct` would shuffle 64. `extra_aggregates` are computed for each group and block.
    """
    bit_mask = F.expr(f"shiftleft(1L, int({value_col} & {2**_BLOCK_BITS - 1}))")
    block = F.shiftright(value_col, _BLOCK_BITS).alias("block")
    return df.groupBy(*keys, block).agg(
        F.bit_or(bit_mask).alias("bits"), *extra_aggregates
    )


def bitmap_cardinality(condition: Column | None = None) -> Column:
    """Return an aggregate that counts the values in `build_bitmaps` output, optionally filtered by `condition`."""
    bit_count = F.bit_count("bits")
    return F.coalesce(
        F.sum(bit_count if condition is None else F.when(condition, bit_count)),
        F.lit(0),
    )


def count_distinct_longs(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return the exact distinct count of `value_col` for each group as `output_col`."""
    return (
        build_bitmaps(df, keys, value_col)
        .groupBy(*keys)
        .agg(bitmap_cardinality().alias(output_col))
    )
