"""Calendar parts used by the period reports.

``year`` is the calendar year and ``iso_week`` the ISO-8601 week, so 2021-01-01 is year 2021,
week 53; the four together form one grain, not a rollup.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PERIOD_COLUMNS = ("year", "iso_week", "quarter", "month")


def period_parts(ts: Column) -> list[Column]:
    return [
        F.year(ts).alias("year"),
        F.weekofyear(ts).alias("iso_week"),
        F.quarter(ts).alias("quarter"),
        F.month(ts).alias("month"),
    ]


def day_boundaries(start: Column, end: Column) -> Column:
    """Calendar-day boundaries crossed from start to end (time of day ignored)."""
    return F.datediff(F.to_date(end), F.to_date(start))
