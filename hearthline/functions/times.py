"""UTC timestamp helpers that are independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

MICROSECOND = timedelta(microseconds=1)
_DATE_OR_TIMESTAMP_PATTERN = (
    r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2})?\z"
)


def epoch_micros(dt: datetime) -> int:
    """Convert a datetime to microseconds since the Unix epoch. Naive datetimes are treated as UTC."""
    return ((dt if dt.tzinfo else dt.replace(tzinfo=UTC)) - EPOCH) // MICROSECOND


def timestamp_literal(dt: datetime) -> Column:
    """Create a timestamp literal. Naive datetimes are treated as UTC."""
    return F.timestamp_micros(F.lit(epoch_micros(dt)))


def format_utc(timestamp: Column, separator: str = "T") -> Column:
    """Format a timestamp in UTC as yyyy-MM-dd and HH:mm:ss, joined by `separator`.

    Avoids date_format, which uses the session time zone and can be affected by daylight saving gaps.
    """
    utc_ntz = F.timestamp_add(
        "MICROSECOND",
        F.unix_micros(timestamp),
        F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"),
    )
    return F.replace(
        F.substring(utc_ntz.cast("string"), 1, 19), F.lit(" "), F.lit(separator)
    )


def parse_utc(text: Column) -> Column:
    """Parse yyyy-MM-dd or yyyy-MM-ddTHH:mm:ss as UTC. Return null for other formats and invalid dates."""
    suffix = F.when(text.contains("T"), "Z").otherwise("T00:00:00Z")
    return F.when(
        text.rlike(_DATE_OR_TIMESTAMP_PATTERN),
        F.concat(text, suffix).try_cast("timestamp"),
    )


def period_start(
    timestamp: Column, duration: timedelta, offset: timedelta = timedelta()
) -> Column:
    """Floor a timestamp to the start of its period. Periods are aligned to midnight UTC plus `offset`."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(
        micros - F.pmod(micros - offset // MICROSECOND, F.lit(duration // MICROSECOND))
    )


def elapsed(start: Column, end: Column, unit: timedelta) -> Column:
    """Return the time from `start` to `end` as a fractional number of the given unit."""
    return (F.unix_micros(end) - F.unix_micros(start)) / (unit // MICROSECOND)
