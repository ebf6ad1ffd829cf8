"""Calendar buckets for zone-less timestamps.

``date_trunc`` returns a zoned timestamp, so in a session whose time zone
observes daylight saving an hour bucket can move (02:30 on a spring-forward
day truncates to 03:00).  These helpers build buckets from the calendar
fields instead, which never depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def month_start(ts: Column | str) -> Column:
    """First day of the timestamp's calendar month, as a date."""
    return F.trunc(F.to_date(_c(ts)), "month")


def hour_start(ts: Column | str) -> Column:
    """The timestamp truncated to its clock hour, still zone-less.

    Midnight of the timestamp's date plus its hour as a day-time interval:
    plain wall-clock arithmetic, and cheaper than rebuilding the timestamp
    from its calendar fields.
    """
    t = _c(ts)
    return F.to_date(t).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.hour(t))


def weekday_sun0(day: Column | str) -> Column:
    """Weekday number with Sunday = 0 through Saturday = 6."""
    return (F.dayofweek(_c(day)) - 1).cast("int")


def months_apart(later_month: Column | str, earlier_month: Column | str) -> Column:
    """Whole calendar months between two month-start dates."""
    a, b = _c(later_month), _c(earlier_month)
    return ((F.year(a) - F.year(b)) * 12 + F.month(a) - F.month(b)).cast("int")


def microseconds_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in whole microseconds (negative when end is earlier).

    Built from the day-time interval ``end - start``, which for zone-less
    timestamps is plain wall-clock arithmetic.  (``timestamp_diff`` on such
    timestamps goes through the session time zone and is off by an hour for
    times inside a daylight-saving gap.)
    """
    interval = _c(end) - _c(start)

    def part(field: str) -> Column:
        return F.extract(F.lit(field), interval)

    return (part("DAY").cast("bigint") * F.lit(86_400_000_000)
            + part("HOUR").cast("bigint") * F.lit(3_600_000_000)
            + part("MINUTE").cast("bigint") * F.lit(60_000_000)
            + (part("SECOND") * F.lit(1_000_000)).cast("bigint"))


MICROS_PER_MINUTE = 60_000_000
