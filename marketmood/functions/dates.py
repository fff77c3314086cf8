"""Date and time expressions; none depends on the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(c) -> Column:
    """The first ten characters of an ISO time read as yyyy-MM-dd, no zone shift.

    NULL when the text is NULL or those characters are not a real date.
    """
    head = F.substring(_col(c), 1, 10)
    return F.when(head.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
                  F.try_to_date(head, "yyyy-MM-dd"))


def epoch_seconds_to_timestamp(c) -> Column:
    """Epoch seconds (integer or fractional) to a UTC timestamp, truncated to the microsecond."""
    return F.timestamp_seconds(_col(c))


def utc_wall_clock(c) -> Column:
    """The UTC wall-clock time of an instant, as a zone-less timestamp."""
    seconds = (F.unix_micros(_col(c)).cast("decimal(18,0)") / 1_000_000).cast("decimal(18,6)")
    zero = F.lit(0)
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(zero, zero, zero, seconds)


def iso_utc_text(c) -> Column:
    """yyyy-MM-ddTHH:mm:ss in UTC, with .ffffff only when the microseconds are not zero."""
    # A zone-less timestamp as text has a space before the time and no trailing zeros.
    text = F.replace(utc_wall_clock(c).cast("string"), F.lit(" "), F.lit("T"))
    return F.when(F.contains(text, F.lit(".")), F.rpad(text, 26, "0")).otherwise(text)


def utc_day(c) -> Column:
    """The UTC calendar day of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(c)) / 86_400_000_000).cast("int"))


def exchange_wall_clock(c, zone: str = "America/New_York") -> Column:
    """The wall-clock time of an instant in ``zone``, as a zone-less timestamp."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall_clock(c))
