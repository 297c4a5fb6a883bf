"""Date arithmetic on TIMESTAMP_NTZ values, independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime

SECONDS_PER_DAY = 86400


def timestamp_literal(value: datetime) -> str:
    """Return a SQL TIMESTAMP_NTZ literal for a naive datetime."""
    return f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'"


def day(value: date) -> str:
    """Return a SQL DATE literal for a date or the date part of a datetime."""
    return f"DATE '{value.year:04}-{value.month:02}-{value.day:02}'"


def days_after(moment: str, origin: datetime | str) -> str:
    """Return SQL for fractional days from ``origin`` to ``moment``, negative before ``origin``."""
    start = timestamp_literal(origin) if isinstance(origin, datetime) else origin
    seconds = f"CAST({moment} - {start} AS DECIMAL(18, 6))"
    return f"(CAST({seconds} AS DOUBLE) / {SECONDS_PER_DAY})"


def month_start(moment: str) -> str:
    """Return SQL for the first day of the month containing ``moment``."""
    return f"trunc(CAST({moment} AS DATE), 'MONTH')"


def month_number(moment: str) -> str:
    """Return SQL for a sequential month index, so that differences ignore the day of month."""
    return f"(year({moment}) * 12 + month({moment}))"
