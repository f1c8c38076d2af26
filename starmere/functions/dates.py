"""Date and time arithmetic in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_SECONDS = 86_400

# The Gregorian calendar repeats every 400 years, which is 146,097 days.
_CYCLE_YEARS = 400
_CYCLE_SECONDS = 146_097 * DAY_SECONDS


def utc_date(epoch: Column) -> Column:
    """Convert epoch seconds to a UTC date; -1 maps to 1969-12-31."""
    return F.date_from_unix_date(F.floor(epoch / DAY_SECONDS).cast("int"))


def utc_timestamp(epoch: Column) -> Column:
    """Convert epoch seconds to a TIMESTAMP_NTZ in UTC."""
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + F.make_dt_interval(
        secs=epoch
    )


def epoch_seconds(timestamp: Column) -> Column:
    """Convert a TIMESTAMP_NTZ in UTC to whole epoch seconds."""
    days = F.unix_date(timestamp.cast("date")).cast("bigint")
    return (
        days * DAY_SECONDS
        + F.hour(timestamp) * 3600
        + F.minute(timestamp) * 60
        + F.second(timestamp)
    )


def iso_utc(epoch: Column) -> Column:
    """Format epoch seconds as an ISO 8601 string such as 2020-01-31T00:00:00.

    Dirty data can contain values far outside the timestamp range, such as nanoseconds sent as seconds.
    These are shifted into range by whole calendar cycles, which are then added back to the year.
    """
    cycle_offset = F.pmod(epoch, F.lit(_CYCLE_SECONDS))
    cycles = ((epoch.cast("decimal(25,0)") - cycle_offset) / _CYCLE_SECONDS).cast(
        "bigint"
    )
    shifted_timestamp = utc_timestamp(cycle_offset)
    year = F.year(shifted_timestamp) + cycles * _CYCLE_YEARS
    parts = (
        extract(shifted_timestamp)
        for extract in (F.month, F.day, F.hour, F.minute, F.second)
    )
    formatted = F.format_string("%04d-%02d-%02dT%02d:%02d:%02d", year, *parts)
    return F.when(epoch.isNotNull(), formatted)


def week_start(date: Column) -> Column:
    """Return the Monday on or before a date."""
    return F.date_sub(date, F.weekday(date))
