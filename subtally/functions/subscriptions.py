"""Column expressions for subscription state.

``status`` and ``cancelled_at`` can be inconsistent. Billing uses the status; analytics use the date.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit

from subtally.functions.dates import DateLike, to_column, days_between

ACTIVE = "active"
CANCELLED = "cancelled"


def is_active() -> Column:
    """Check whether the status is exactly 'active'."""
    return col("status") == ACTIVE


def has_cancel_date() -> Column:
    """Check whether ``cancelled_at`` is set, even if it is in the future or before the start."""
    return col("cancelled_at").isNotNull()


def is_cancellable() -> Column:
    """Check whether the subscription is active and has no cancellation date."""
    return is_active() & ~has_cancel_date()


def is_running(day: DateLike) -> Column:
    """Check whether ``day`` is on or after the start date and before any cancellation date."""
    day = to_column(day)
    return (col("start_date") <= day) & (
        ~has_cancel_date() | (col("cancelled_at") > day)
    )


def duration_days(run_day: date) -> Column:
    """Return the signed days from start to cancellation, or to ``run_day`` if not cancelled."""
    return days_between("start_date", coalesce("cancelled_at", lit(run_day)))


def cancelled_within(days: int) -> Column:
    """Check for a cancellation at most ``days`` days after the start (inclusive). Never null."""
    return (days_between("start_date", "cancelled_at") <= days).eqNullSafe(True)
