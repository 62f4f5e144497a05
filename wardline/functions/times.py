"""Arithmetic on wall-clock timestamps (``timestamp_ntz``).

``date_trunc``, ``date_format`` and ``timestampdiff`` convert through the session time zone and
shift values around daylight saving transitions. These expressions avoid that conversion.
"""

from __future__ import annotations

from datetime import date, datetime, time

from wardline.functions.text import Sql

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def as_datetime(value: date) -> datetime:
    """Convert a date to a datetime at midnight. Naive datetimes are returned unchanged."""
    if not isinstance(value, datetime):
        return datetime.combine(value, time.min)
    if value.tzinfo is not None:
        raise ValueError(f"warehouse times have no time zone, but {value} has one")
    return value


def timestamp_ntz_literal(value: date) -> Sql:
    """Build a ``TIMESTAMP_NTZ`` literal. Dates are interpreted as midnight."""
    return f"TIMESTAMP_NTZ '{as_datetime(value).isoformat(sep=' ')}'"


def in_time_range(ts: Sql, start: date, end: date) -> Sql:
    """Check whether a timestamp is between ``start`` and ``end``, inclusive."""
    return (
        f"{ts} BETWEEN {timestamp_ntz_literal(start)} AND {timestamp_ntz_literal(end)}"
    )


def start_of_day(ts: Sql) -> Sql:
    """Truncate a timestamp to the day."""
    return f"CAST(CAST({ts} AS DATE) AS TIMESTAMP_NTZ)"


def start_of_hour(ts: Sql) -> Sql:
    """Truncate a timestamp to the hour."""
    return f"({start_of_day(ts)} + make_dt_interval(0, hour({ts})))"


def start_of_week(ts: Sql) -> Sql:
    """Return the date of the Monday on or before a timestamp."""
    return f"date_sub(CAST({ts} AS DATE), weekday({ts}))"


def start_of_month(ts: Sql) -> Sql:
    """Return the date of the first day of the month."""
    return f"trunc(CAST({ts} AS DATE), 'month')"


def month_index(ts: Sql) -> Sql:
    """Return an index that increments by one each calendar month."""
    return f"(year({ts}) * 12 + month({ts}))"


def micros_between(start: Sql, end: Sql) -> Sql:
    """Return the exact number of microseconds from ``start`` to ``end``."""
    return f"(({end} - {start}) DIV INTERVAL '0.000001' SECOND)"


def age_in_years(birth_ts: Sql, as_of_ts: Sql) -> Sql:
    """Return the age in completed years, negated if ``birth_ts`` is after ``as_of_ts``.

    A year is complete once the month, day and time of birth are reached, so in non-leap years a
    29 February birthday falls on 1 March.
    """
    return (
        f"CASE WHEN {birth_ts} <= {as_of_ts} THEN {_full_years_between(birth_ts, as_of_ts)} "
        f"ELSE -{_full_years_between(as_of_ts, birth_ts)} END"
    )


def _full_years_between(start: Sql, end: Sql) -> Sql:
    before_anniversary = f"{_time_of_year(end)} < {_time_of_year(start)}"
    return f"(year({end}) - year({start}) - if({before_anniversary}, 1, 0))"


def _time_of_year(ts: Sql) -> Sql:
    return f"struct(month({ts}), day({ts}), {ts} - {start_of_day(ts)})"
