"""Ageing bucket definitions and helper expressions."""

from __future__ import annotations

from datetime import datetime

from duebook.functions.dates import timestamp_literal

# Maps each report column to its range of days until the due date; negative days are overdue.
# Boundaries are whole days, so a fractional value between two buckets counts only in the total.
AGEING_BUCKETS = {
    "vencido_30": "BETWEEN -30 AND -1",
    "vencido_60": "BETWEEN -60 AND -31",
    "vencido_90": "BETWEEN -90 AND -61",
    "vencido_120": "BETWEEN -120 AND -91",
    "vencido_mas": "< -120",
    "vencido_total": "< 0",
    "vencer_30": "BETWEEN 0 AND 30",
    "vencer_60": "BETWEEN 31 AND 60",
    "vencer_90": "BETWEEN 61 AND 90",
    "vencer_120": "BETWEEN 91 AND 120",
    "vencer_mas": "> 120",
    "vencer_total": ">= 0",
}
_CLIP_DAYS = 121


def quantize_days(days: str, lookback_days: int = 0) -> str:
    """Quantize ``days`` to a few hundred distinct values without changing their ageing buckets.

    Fractional parts become 0.5 and extreme values are clipped. Buckets are also preserved for
    cut-offs up to ``lookback_days`` whole days earlier.
    """
    lower_bound = -_CLIP_DAYS - lookback_days
    upper_bound = _CLIP_DAYS
    return (
        f"CASE WHEN {days} < {lower_bound} THEN {lower_bound}D WHEN {days} > {upper_bound} THEN {upper_bound}D "
        f"ELSE (floor({days}) + ceil({days})) / 2 END"
    )


def clipped_due_date(due_date: str, cutoff: datetime) -> str:
    """Clip ``due_date`` to within ``_CLIP_DAYS`` of the cut-off, preserving its ageing buckets."""
    min_date, max_date = (
        f"{timestamp_literal(cutoff)} {sign} INTERVAL {_CLIP_DAYS} DAYS"
        for sign in "-+"
    )
    return f"CASE WHEN {due_date} < {min_date} THEN {min_date} WHEN {due_date} > {max_date} THEN {max_date} ELSE {due_date} END"
