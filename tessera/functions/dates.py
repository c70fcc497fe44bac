"""Strict date parsing and calendar parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_date_strict(c: Column, fmt: str, shape: str) -> Column:
    """Parse ``c`` with ``fmt`` only when it matches the regex ``shape``; otherwise NULL."""
    return F.when(c.rlike(shape), F.try_to_date(c, fmt))


def parse_iso_or_us_short(c: Column) -> Column:
    """'yyyy-MM-dd', else 'MM/dd/yy' read as 20yy, else NULL."""
    return F.coalesce(
        parse_date_strict(c, "yyyy-MM-dd", r"^\d{4}-\d{2}-\d{2}$"),
        parse_date_strict(c, "MM/dd/yy", r"^\d{2}/\d{2}/\d{2}$"),
    )


def parse_short_year_pivot(c: Column, pivot: int = 69) -> Column:
    """Parse 'M/d/yy' the way C's strptime reads %y: 69-99 are 19yy, 00-68 are 20yy.

    Spark's ``yy`` always gives 20yy, so the century is written into the text first and the
    date is parsed once as 'M/d/yyyy'.
    """
    yy = F.substring(c, -2, 2)
    century = F.when(yy >= F.lit(f"{pivot:02d}"), F.lit("19")).otherwise(F.lit("20"))
    full = F.concat(F.substring_index(c, "/", 2), F.lit("/"), century, yy)
    return F.when(c.rlike(r"^\d{1,2}/\d{1,2}/\d{2}$"), F.try_to_date(full, "M/d/yyyy"))


def weekday_monday0(c: Column) -> Column:
    """Weekday with Monday 0 to Sunday 6 (``dayofweek`` is Sunday 1)."""
    return F.weekday(c)


def is_weekend(c: Column) -> Column:
    return F.weekday(c) >= 5


def hour_start(c: Column) -> Column:
    """The first instant of the hour of a timestamp without zone, whatever the session's time zone."""
    return F.to_date(c).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.hour(c))
