"""Joins that handle key skew on the larger side."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_join(
    facts: DataFrame, lookup_table: DataFrame, join_key: str, how: str = "left"
) -> DataFrame:
    """Join `facts` to a `lookup_table` with one row per non-null `join_key`, allowing hot keys to be split.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle, which is not
    true of a table just aggregated by `join_key`. Null-safe equality hashes the key differently, forcing a
    separate shuffle of the smaller side. A small enough lookup table is still broadcast as usual.
    """
    renamed = lookup_table.withColumnRenamed(join_key, "_lookup_key")
    return facts.join(
        renamed, F.col(join_key).eqNullSafe(F.col("_lookup_key")), how
    ).drop("_lookup_key")
