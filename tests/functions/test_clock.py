from datetime import datetime, timedelta

from pyspark.sql import functions as F

from tests.support.compare import assert_rows_equal
from tests.support.rows import create_df
from wakeline.functions import clock


def test_parse_rfc3339_converts_to_utc_and_returns_null_for_invalid_input(spark):
    valid_cases = {
        "2025-03-09T02:30:00Z": datetime(2025, 3, 9, 2, 30),
        "2025-03-03T08:15:00.5Z": datetime(2025, 3, 3, 8, 15, 0, 500000),
        "2025-03-03T08:15:00.123456999999999999999Z": datetime(
            2025, 3, 3, 8, 15, 0, 123456
        ),
        "2025-03-09T08:00:00+05:30": datetime(2025, 3, 9, 2, 30),
        "2025-03-03T08:15:00.25-00:30": datetime(2025, 3, 3, 8, 45, 0, 250000),
        "2024-02-29T23:00:00-23:59": datetime(2024, 3, 1, 22, 59),
        "0001-01-01T00:00:00Z": datetime.min,
        "9999-12-31T23:59:59.999999Z": datetime.max,
    }
    invalid_inputs = [
        *(
            None,
            "",
            "x",
            "1741000000",
            "2025-03-03",
            "2025-03-03T08:15:00",
            "2025-03-03 08:15:00Z",
        ),
        *(
            "2025-02-30T00:00:00Z",
            "2025-03-03T24:00:00Z",
            "2025-03-03T08:15:60Z",
            "2025-3-3T8:15:00Z",
        ),
        *(
            "2025-03-03T08:15:00.Z",
            "2025-03-03T08:15:00z",
            "2025-03-03T08:15:00Z\n",
            " 2025-03-03T08:15:00Z",
        ),
        *(
            "2025-03-03T08:15:00+0530",
            "2025-03-03T08:15:00+24:00",
            "0001-01-01T00:00:00+00:01",
        ),
    ]
    expected = valid_cases | dict.fromkeys(invalid_inputs)
    input_df = create_df(spark, "text string", zip(expected))
    assert_rows_equal(
        input_df.withColumn("time", clock.parse_rfc3339(F.col("text"))),
        expected.items(),
    )


def test_format_rfc3339_uses_microsecond_precision(spark):
    timestamps = [
        datetime.min,
        datetime(2025, 3, 9, 2, 30),
        datetime(2025, 3, 3, 8, 15, 0, 120000),
        datetime.max,
    ]
    formatted_df = create_df(spark, "time timestamp_ntz", zip(timestamps)).select(
        clock.format_rfc3339(F.col("time"))
    )
    assert_rows_equal(
        formatted_df,
        [(ts.isoformat(timespec="microseconds") + "Z",) for ts in timestamps],
    )


def test_period_start_rounds_down_before_epoch_and_in_dst_gap(spark):
    expected = {
        datetime(1969, 12, 31, 23, 59, 59, 999999): datetime(1969, 12, 31, 23, 55),
        datetime(2025, 3, 9, 2, 34, 59, 999999): datetime(2025, 3, 9, 2, 30),
        datetime(2025, 3, 9, 2, 35): datetime(2025, 3, 9, 2, 35),
    }
    input_df = create_df(spark, "time timestamp_ntz", zip(expected))
    assert_rows_equal(
        input_df.withColumn(
            "start", clock.period_start(F.col("time"), timedelta(minutes=5))
        ),
        expected.items(),
    )
