from datetime import timedelta
from random import Random

import numpy as np
from pyspark.sql import functions as F

from tests.support.compare import assert_rows_equal
from tests.support.rows import at, create_df
from wakeline.plans.grouping import count_distinct_longs, build_bitmaps
from wakeline.plans.quantiles import exact_quantiles
from wakeline.plans.spans import overlaps_any, compute_time_spans
from wakeline.plans.ticks import trailing_sums


def test_count_distinct_longs_is_exact(spark):
    numbers = [-(2**63), -65, -64, -1, 0, 0, 31, 32, 63, 63, 64, 2**63 - 1]
    df = create_df(
        spark,
        "key string, number bigint",
        [*(("a", number) for number in numbers), ("a", None), ("b", None)],
    )
    assert_rows_equal(
        count_distinct_longs(df, ["key"], "number", "count"),
        [("a", len(set(numbers))), ("b", 0)],
    )


def test_bitmaps_pack_64_consecutive_values_per_row(spark):
    assert build_bitmaps(spark.range(6400), [], "id").count() == 100


def test_exact_quantiles_interpolate_like_numpy(spark, as_if_large):
    rng = Random(0)
    groups = {
        "hot": [rng.randrange(-500, 500) for _ in range(2000)],
        "two": [1, 10],
        "one": [4],
    }
    rows = [
        (key, value) for key, values in groups.items() for value in [*values, None]
    ] + [("none", None)]
    quantiles = {"least": 0.0, "median": 0.5, "tail": 0.99, "greatest": 1.0}
    result_df = exact_quantiles(
        create_df(spark, "key string, value bigint", rows),
        ["key"],
        "value",
        quantiles,
        {"n": F.lit(1)},
    )
    expected = [
        (key, len(values) + 1, *np.quantile(values, [*quantiles.values()]).tolist())
        for key, values in groups.items()
    ]
    assert_rows_equal(result_df, [*expected, ("none", 1, None, None, None, None)])


def test_trailing_window_includes_start_and_excludes_end(spark):
    df = create_df(
        spark, "time timestamp_ntz, amount int", [(at(-0.000001), 1), (at(0), 10)]
    )
    sums_df = trailing_sums(
        df, F.col("time"), timedelta(seconds=10), {"total": F.col("amount")}
    )
    assert_rows_equal(sums_df, [(at(0), 1), (at(5), 11), (at(10), 10)])


def test_late_record_does_not_widen_batch_time_spans(spark):
    def create_times_df(*seconds):
        return create_df(spark, "time timestamp_ntz", zip(map(at, seconds)))

    year_seconds = 365 * 86_400
    time_col = F.col("time")
    spans = compute_time_spans(
        create_times_df(-year_seconds, 0, 100), "time", reach=timedelta(seconds=10)
    )
    stored_df = create_times_df(
        -year_seconds + 10, -year_seconds + 11, -11, -10, 50, 110, 111
    )
    assert_rows_equal(
        stored_df.filter(overlaps_any(time_col, time_col, spans)),
        create_times_df(-year_seconds + 10, -10, 50, 110).collect(),
    )

    daily_df = create_times_df(*range(0, year_seconds, 86_400))
    (span,) = compute_time_spans(daily_df, "time")
    assert daily_df.filter(overlaps_any(time_col, time_col, [span])).count() == 365
