"""Date and time column expressions."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from quarry.functions._util import as_col


def parse_date(c) -> Column:
    """'YYYY-MM-DD' text to a date; '' and NULL give NULL, other bad text fails."""
    col = as_col(c)
    return F.to_date(F.nullif(col, F.lit("")), "yyyy-MM-dd")


def utc_wall_time(c) -> Column:
    """An instant (TIMESTAMP) as its zone-less UTC wall time, whatever the session zone."""
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"),
                              as_col(c).cast("timestamp_ntz"))


def utc_date(c) -> Column:
    """UTC calendar date of an instant."""
    return F.to_date(utc_wall_time(c))


def format_local_time(c, tz: str, fmt: str = "dd/MM/yyyy HH:mm:ss") -> Column:
    """An instant as wall time in zone ``tz``, formatted (day first by default)."""
    wall = F.convert_timezone(F.current_timezone(), F.lit(tz),
                              as_col(c).cast("timestamp_ntz"))
    return F.date_format(wall, fmt)


def null_if_before(end, start) -> Column:
    """NULL an end time that precedes its start; equal times or a NULL start keep it."""
    e, s = as_col(end), as_col(start)
    return F.when(e < s, F.lit(None)).otherwise(e)


def duration_seconds(start, end) -> Column:
    """Whole seconds from start to end; NULL if either is NULL."""
    return F.timestamp_diff("SECOND", as_col(start), as_col(end))


def latest_of(*cols) -> Column:
    """The later of several times, ignoring NULLs."""
    return F.greatest(*[as_col(c) for c in cols])


def timestamp_text(c) -> Column:
    """A timestamp written 'YYYY-MM-DD HH:MM:SS'."""
    return F.date_format(as_col(c), "yyyy-MM-dd HH:mm:ss")
