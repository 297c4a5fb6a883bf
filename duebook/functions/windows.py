"""SQL fragments for window specifications."""

from __future__ import annotations

from collections.abc import Collection

ROWS_THROUGH_CURRENT = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
ROWS_BEFORE_CURRENT = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
ALL_ROWS = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def window(by: Collection[str], order_by: Collection[str] = ()) -> str:
    """Build a window spec. Each partition runs in a single task, so its size must be bounded."""
    partition_clause = f"PARTITION BY {', '.join(by)}"
    return (
        f"{partition_clause} ORDER BY {', '.join(order_by)}"
        if order_by
        else partition_clause
    )
