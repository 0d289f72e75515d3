"""Exact arithmetic on timezone-naive UTC timestamps.

`date_trunc`, `date_format`, `unix_micros` and `timestampdiff` all convert through the session time zone,
which shifts timestamps that fall in a daylight saving time gap. These helpers avoid that conversion.
"""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from wakeline.functions.binding import let

EPOCH = datetime(1970, 1, 1)
MICROS_PER_SECOND = 1_000_000

# RFC 3339: date, "T", time, optional fractional seconds, then "Z" or a numeric offset.
_RFC3339_PATTERN = (
    r"^(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)\z"
)


def to_naive_utc(moment: datetime) -> datetime:
    """Convert `moment` to a naive UTC datetime. Naive input is assumed to be UTC already."""
    return (
        moment.astimezone(timezone.utc).replace(tzinfo=None)
        if moment.tzinfo
        else moment
    )


def utc_now() -> datetime:
    return to_naive_utc(datetime.now(timezone.utc))


def duration_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def literal(moment: datetime | None) -> Column:
    return F.lit(moment and to_naive_utc(moment).isoformat()).cast("timestamp_ntz")


def micros_between(start: Column, end: Column) -> Column:
    return F.call_function("div", end - start, F.expr("INTERVAL '0.000001' SECOND"))


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Return the number of seconds from `start` to `end`, rounded down."""
    return floor_div(micros_between(start, end), MICROS_PER_SECOND)


def to_micros(moment: Column) -> Column:
    return micros_between(literal(EPOCH), moment)


def add_micros(moment: Column, micros: Column | int) -> Column:
    return F.timestamp_add("MICROSECOND", F.lit(micros), moment)


def from_micros(epoch_micros: Column) -> Column:
    return add_micros(literal(EPOCH), epoch_micros)


def from_seconds(epoch_seconds: Column) -> Column:
    return from_micros(epoch_seconds.cast("bigint") * MICROS_PER_SECOND)


def floor_div(value: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity, without casting to double."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def period_index(moment: Column, duration: timedelta) -> Column:
    """Return the number of whole periods of the given duration between the Unix epoch and `moment`."""
    return floor_div(to_micros(moment), duration_micros(duration))


def period_start(moment: Column, duration: timedelta) -> Column:
    return from_micros(period_index(moment, duration) * duration_micros(duration))


def parse_rfc3339(text: Column) -> Column:
    """Parse an RFC 3339 string as a UTC timestamp truncated to microseconds, or null if it is invalid."""
    utc_timestamp = F.when(
        text.endswith("Z"), text.try_cast("timestamp_ntz")
    ).otherwise(let(text, _normalize_to_utc))
    return F.when(text.rlike(_RFC3339_PATTERN), utc_timestamp)


def _normalize_to_utc(text: Column) -> Column:
    """Convert a timestamp string with a numeric offset to UTC, or null if the result is outside years 1 to 9999.

    The offset is applied manually because Spark's parser only supports offsets up to 18 hours.
    """
    local_timestamp = F.left(text, F.length(text) - 6).try_cast("timestamp_ntz")
    utc_timestamp = local_timestamp - F.right(text, F.lit(6)).try_cast(
        "interval hour to minute"
    )
    return F.when(F.year(utc_timestamp).between(1, 9999), utc_timestamp)


def format_rfc3339(moment: Column) -> Column:
    """Text such as 2025-03-03T08:15:00.000000Z, always with six fraction digits."""
    text = F.replace(moment.cast("string"), F.lit(" "), F.lit("T"))
    return F.concat(
        F.rpad(F.rpad(text, F.greatest(F.length(text), F.lit(20)), "."), 26, "0"),
        F.lit("Z"),
    )
