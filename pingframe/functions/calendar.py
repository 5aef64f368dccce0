"""Calendar expressions; the session calendar is UTC (see session.ensure_utc)."""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_day(ts: Column) -> Column:
    return F.to_date(ts)


def utc_year(ts: Column) -> Column:
    return F.year(ts)


def utc_month(ts: Column) -> Column:
    return F.month(ts)


def month_index(year: Column, month: Column) -> Column:
    """Months since year 0, so consecutive months differ by one."""
    return year * F.lit(12) + month - F.lit(1)


def day_sequence(first: dt.date, last: dt.date) -> Column:
    """Every calendar day from `first` to `last` inclusive, exploded."""
    if first > last:
        raise ValueError(f"range start {first} is after its end {last}")
    return F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 DAY")))


def month_bounds(first: tuple[int, int], last: tuple[int, int]) -> list[tuple[int, int]]:
    """The (year, month) pairs from `first` to `last` inclusive."""
    if first > last:
        raise ValueError(f"month range start {first} is after its end {last}")
    out, (y, m) = [], first
    while (y, m) <= last:
        out.append((y, m))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def calendar_periods(ranges, first_col: str = "first_day", last_col: str = "last_day",
                     unit: str = "day"):
    """Expand a table of inclusive day ranges into one row per period.

    unit 'day' gives `day`; unit 'month' gives `year`, `month`, `month_start`
    and `month_end`, clipped to the range (a range ending mid-month ends there).
    A range whose start is after its end fails the job: without a step,
    `sequence` would count down.
    """
    first, last = F.col(first_col), F.col(last_col)
    checked = ranges.where(F.assert_true(first <= last, F.lit(
        "a calendar range starts after it ends")).isNull())
    if unit == "day":
        return checked.withColumn("day", F.explode(F.sequence(first, last,
                                                              F.expr("INTERVAL 1 DAY"))))
    if unit != "month":
        raise ValueError(f"unknown period unit {unit!r}; use 'day' or 'month'")
    starts = F.sequence(F.trunc(first, "month"), F.trunc(last, "month"),
                        F.expr("INTERVAL 1 MONTH"))
    months = checked.withColumn("_m", F.explode(starts))
    return months.select(
        *ranges.columns,
        F.year("_m").alias("year"), F.month("_m").alias("month"),
        F.greatest(F.col("_m"), first).alias("month_start"),
        F.least(F.last_day("_m"), last).alias("month_end"))
