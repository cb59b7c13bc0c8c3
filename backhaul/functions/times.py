"""Arithmetic on UTC `timestamp_ntz` values that is independent of the session time zone.

`date_format`, `date_trunc` and `unix_millis` convert through the session time zone, which shifts timestamps that
fall in a daylight saving gap.
"""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?\z"
)


def moment(value: datetime) -> Column:
    """Return a UTC `timestamp_ntz` literal. A naive datetime is assumed to be UTC."""
    naive_utc = value.astimezone(UTC).replace(tzinfo=None) if value.tzinfo else value
    return F.lit(naive_utc.isoformat(" ")).cast("timestamp_ntz")


def parse_timestamp(text: Column) -> Column:
    """Parse 'yyyy-MM-dd', optionally followed by a space or 'T' and 'HH:mm:ss[.ffffff]'. Return null if invalid."""
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def count_whole_units(duration: Column, unit: str) -> Column:
    """Divide a day-time interval by `unit` (such as '1 HOUR'), truncating towards zero."""
    return F.call_function("div", duration, F.expr(f"INTERVAL {unit}"))


def epoch_micros(ts: Column) -> Column:
    return count_whole_units(
        ts - F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"), "1 MICROSECOND"
    )


def time_bucket(ts: Column, seconds: float) -> Column:
    """Return the index of the bucket containing `ts`, for buckets of width `seconds` counted from the epoch."""
    micros = epoch_micros(ts)
    bucket_micros = F.lit(round(seconds * 1_000_000))
    return F.call_function("div", micros - F.pmod(micros, bucket_micros), bucket_micros)


def epoch_millis(ts: Column) -> Column:
    return time_bucket(ts, 0.001)


def seconds_to_interval(seconds: float) -> Column:
    return F.expr(f"INTERVAL {round(seconds * 1_000_000)} MICROSECOND")


def hour_start(ts: Column) -> Column:
    return ts.cast("date").cast("timestamp_ntz") + F.make_dt_interval(hours=F.hour(ts))


def format_time_of_day(ts: Column) -> Column:
    """Format a timestamp as 'HH:mm:ss', truncating fractional seconds."""
    return F.substring(F.substring_index(ts.cast("string"), " ", -1), 1, 8)


def format_year_month(day: Column) -> Column:
    """Format a date as 'YYYY-MM'."""
    return F.substring(day.cast("string"), 1, 7)
