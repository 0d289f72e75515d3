"""Exact quantiles that, unlike `percentile`, do not buffer all of a group's values in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.plans.evaluation import materialize
from wakeline.plans.ordered import OrderedGroups, group_sum, running_sum


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    sums: Mapping[str, Column],
) -> DataFrame:
    """Compute the totals in `sums` and the linearly interpolated `quantiles` of `value_col` for each group.

    Rows with a null value are included in the totals but excluded from the quantiles.
    """
    counts_df = df.groupBy(*keys, value_col).agg(
        F.count(value_col).alias("_copies"),
        *(F.sum(expr).alias(name) for name, expr in sums.items()),
    )
    counts_df = materialize(counts_df, "value-counts")
    frequency = F.col("_copies")
    ranked_df = OrderedGroups(counts_df, keys, [value_col]).scan(
        counts_df, _reached=running_sum(frequency), _size=group_sum(frequency)
    )

    def get_value_at_rank(rank: Column) -> Column:
        return F.min(F.when(F.col("_reached") > rank, F.col(value_col)))

    def interpolate_quantile(probability: float) -> Column:
        rank = (F.col("_size") - 1) * probability
        lower = get_value_at_rank(F.floor(rank))
        upper = get_value_at_rank(F.ceil(rank))
        return lower + (upper.cast("double") - lower) * F.max(rank - F.floor(rank))

    return ranked_df.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in sums),
        *(
            interpolate_quantile(probability).alias(name)
            for name, probability in quantiles.items()
        ),
    )
