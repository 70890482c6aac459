"""Calendar and duration expressions on zone-free timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Display label, e.g. 'Mar 04, 2024 09:50 PM'.
LABEL_PATTERN = "MMM dd, yyyy hh:mm a"


def day_of_week_sunday0(c) -> Column:
    """0 = Sunday through 6 = Saturday."""
    return (F.dayofweek(_col(c)) - 1).cast("int")


def iso_week(c) -> Column:
    return F.weekofyear(_col(c)).cast("int")


def quarter_hour_key(c) -> Column:
    """HHMM with minutes floored to a quarter hour: 14:37 gives 1430."""
    ts = _col(c)
    return (F.hour(ts) * 100 + F.floor(F.minute(ts) / 15).cast("int") * 15).cast("int")


def display_label(c) -> Column:
    return F.date_format(_col(c), LABEL_PATTERN)


def elapsed_microseconds(start, end) -> Column:
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end))


def minutes_between(start, end, scale: int | None = None, to_type: str | None = None) -> Column:
    """Exact decimal minutes from start to end (negative if end is earlier),
    optionally rounded half away from zero; NULL if either is NULL."""
    minutes = elapsed_microseconds(start, end).cast("decimal(20,0)") / F.lit(60000000).cast("decimal(20,0)")
    if scale is not None:
        minutes = F.round(minutes, scale)
    return minutes.try_cast(to_type) if to_type else minutes


def minutes_between_double(start, end) -> Column:
    """Unrounded minutes as a double."""
    return elapsed_microseconds(start, end).cast("double") / F.lit(60000000.0)


def truncate_ntz(unit: str, c) -> Column:
    """date_trunc that stays zone-free; weeks start on Monday."""
    return F.date_trunc(unit, _col(c)).cast("timestamp_ntz")


def date_key(c) -> Column:
    """YYYYMMDD as an integer."""
    return F.date_format(_col(c), "yyyyMMdd").cast("int")
