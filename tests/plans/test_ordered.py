from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support.compare import assert_rows_equal
from tests.support.rows import at, create_df
from wakeline.plans import ordered
from wakeline.plans.ordered import OrderedGroups

SCHEMA = "key string, time timestamp_ntz, serial bigint, amount bigint, rare string"
AMOUNT, RARE = "amount", "rare"


def _generate_rows(count: int = 3000) -> list[tuple]:
    rng = Random(0)
    keys = (
        ['hot "key"\N{DRAGON}'] * 40
        + [None] * 30
        + [f"key{index}" for index in range(30)]
    )
    return [
        (
            rng.choice(keys),
            rng.choice([None, at(rng.randrange(20) / 1e6), at(rng.randrange(3600))]),
            serial,
            rng.randrange(-1000, 1000),
            f"rare{serial}" if rng.random() < 0.004 else None,
        )
        for serial in range(count)
    ]


def _build_window_measures() -> dict:
    amount_col = F.col(AMOUNT)
    sparse_col = F.col(RARE)
    return {
        "place": ordered.row_number(),
        "so_far": ordered.running_sum(amount_col),
        "total": ordered.group_sum(amount_col),
        "peak": ordered.running_max(amount_col),
        "earlier_peak": ordered.max_before(amount_col),
        "before": ordered.previous_value(sparse_col),
        "after": ordered.next_value(amount_col),
    }


def _compute_with_native_windows(df):
    window = Window.partitionBy("key").orderBy("time", "serial")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return df.withColumns(
        {
            "place": F.row_number().over(window),
            "so_far": F.sum(AMOUNT).over(window),
            "total": F.sum(AMOUNT).over(Window.partitionBy("key")),
            "peak": F.max(AMOUNT).over(window),
            "earlier_peak": F.max(AMOUNT).over(preceding_window),
            "before": F.last(RARE, ignorenulls=True).over(preceding_window),
            "after": F.lead(AMOUNT).over(window),
        }
    )


def test_small_inputs_are_not_sliced(spark):
    df = create_df(spark, SCHEMA, _generate_rows())
    groups = OrderedGroups(df, ["key"], ["time", "serial"])
    expected_df = _compute_with_native_windows(df)
    assert not groups.cuts
    assert_rows_equal(
        groups.scan(df, **_build_window_measures()).select(*expected_df.columns),
        expected_df.collect(),
    )


def test_skewed_groups_are_split_into_small_slices_and_match_native_windows(
    spark, as_if_large
):
    df = create_df(spark, SCHEMA, _generate_rows())
    result_df = OrderedGroups(df, ["key"], ["time", "serial"]).scan(
        df, **_build_window_measures()
    )
    expected_df = _compute_with_native_windows(df)
    assert_rows_equal(result_df.select(*expected_df.columns), expected_df.collect())
    assert (
        result_df.groupBy("key", "_slice").count().agg(F.max("count")).first()[0]
        < df.count() / 10
    )


@pytest.mark.parametrize("copies_of_one_row", [1, 2000])
@pytest.mark.parametrize(
    "names", [["earlier_peak", "before", "after"], ["place", "total"]]
)
def test_scan_distinct_ignores_duplicates(spark, as_if_large, copies_of_one_row, names):
    distinct_rows = _generate_rows()
    df = create_df(
        spark,
        SCHEMA,
        distinct_rows + distinct_rows[::3] + [distinct_rows[5]] * copies_of_one_row,
    )
    measures = {
        name: measure
        for name, measure in _build_window_measures().items()
        if name in names
    }
    result_df = OrderedGroups(df, ["key"], ["time", "serial"]).scan_distinct(
        df, **measures
    )
    expected_df = _compute_with_native_windows(
        create_df(spark, SCHEMA, distinct_rows)
    ).select("serial", *names)
    assert_rows_equal(result_df.select(*expected_df.columns), expected_df.collect())
