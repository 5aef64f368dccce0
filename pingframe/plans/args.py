"""Argument parsing shared by the jobs: days, months and their ranges."""

from __future__ import annotations

import datetime as dt


def as_day(value: str | dt.date | None) -> dt.date | None:
    """A calendar day from 'YYYY-MM-DD' text or a date; None stays None."""
    if value is None or isinstance(value, dt.date):
        return value
    try:
        return dt.date.fromisoformat(value)
    except ValueError as err:
        raise ValueError(f"day {value!r} is not in YYYY-MM-DD form") from err


def as_month(value: str | tuple[int, int]) -> tuple[int, int]:
    """A (year, month) pair from 'YYYY-MM' text or a pair."""
    if isinstance(value, tuple):
        return value
    try:
        year, month = value.split("-")
        parsed = (int(year), int(month))
    except ValueError as err:
        raise ValueError(f"month {value!r} is not in YYYY-MM form") from err
    if not 1 <= parsed[1] <= 12:
        raise ValueError(f"month {value!r} is not in YYYY-MM form")
    return parsed


def month_range(first: str | tuple[int, int], last: str | tuple[int, int] | None
                ) -> list[tuple[int, int]]:
    """Every month from `first` to `last` (default: `first`), inclusive."""
    a = as_month(first)
    b = as_month(last) if last is not None else a
    if a > b:
        raise ValueError(f"month range start {first} is after its end {last}")
    out, (y, m) = [], a
    while (y, m) <= b:
        out.append((y, m))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def past_day(value: str | dt.date, today: dt.date | None = None) -> dt.date:
    """A day strictly before today (UTC): only finished days are loaded."""
    day = as_day(value)
    today = today or dt.datetime.now(dt.timezone.utc).date()
    if day >= today:
        raise ValueError(f"day {day} is not in the past")
    return day


def past_range(first: str | dt.date, last: str | dt.date | None = None,
               today: dt.date | None = None) -> tuple[dt.date, dt.date]:
    """A range of finished days; a missing end is yesterday."""
    today = today or dt.datetime.now(dt.timezone.utc).date()
    a = past_day(first, today)
    b = past_day(last, today) if last is not None else today - dt.timedelta(days=1)
    if a > b:
        raise ValueError(f"range start {a} is after its end {b}")
    return a, b


def parse_range_text(text: str, today: dt.date | None = None) -> tuple[dt.date, dt.date]:
    """'YYYY-MM-DD:YYYY-MM-DD' or 'YYYY-MM-DD' (to yesterday)."""
    parts = text.split(":")
    if len(parts) == 1:
        return past_range(parts[0], None, today)
    if len(parts) == 2:
        return past_range(parts[0], parts[1], today)
    raise ValueError(f"range {text!r} is not in YYYY-MM-DD:YYYY-MM-DD form")
