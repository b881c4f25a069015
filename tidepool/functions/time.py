"""Calendar helpers on zone-less timestamps and dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def calendar_days(start: Column | str, end: Column | str) -> Column:
    """Calendar days from date(start) to date(end): 23:59 to 00:01 is one day."""
    return F.datediff(F.to_date(_col(end)), F.to_date(_col(start))).cast("bigint")


def month_start(c: Column | str) -> Column:
    """First day of the month of a date or timestamp."""
    return F.trunc(F.to_date(_col(c)), "month")


def week_start(c: Column | str) -> Column:
    """The Monday on or before a date (weeks start on Monday)."""
    d = F.to_date(_col(c))
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)


def months_between_starts(start: Column | str, end: Column | str) -> Column:
    """Whole calendar months from the month of ``start`` to the month of ``end``."""
    s, e = F.to_date(_col(start)), F.to_date(_col(end))
    return ((F.year(e) - F.year(s)) * 12 + F.month(e) - F.month(s)).cast("int")


def whole_seconds(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end`` (negative when end is earlier)."""
    micros = F.unix_micros(_col(end).cast("timestamp")) - F.unix_micros(
        _col(start).cast("timestamp")
    )
    return (F.when(micros >= 0, F.floor(micros / 1_000_000)).otherwise(F.ceil(micros / 1_000_000))).cast(
        "bigint"
    )
