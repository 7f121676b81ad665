"""Helpers for the run date and the dates that jobs derive from it."""

import os
from datetime import date, timedelta

# Environment variable a scheduler sets (as yyyy-mm-dd) to override the run date for a backfill.
RUN_DAY_VARIABLE = "SUBTALLY_RUN_DAY"

# Replication lag of the operational database; the feeds cover the days not yet replicated.
SOURCE_LAG = timedelta(days=2)


def today() -> date:
    """Return the default run date: the environment override if set, otherwise the system date."""
    override = os.environ.get(RUN_DAY_VARIABLE)
    return date.fromisoformat(override) if override else date.today()


def get_source_end_date(run_day: date) -> date:
    """Return the last date fully covered by the replicated operational tables."""
    return run_day - SOURCE_LAG


def previous_month_end(day: date) -> date:
    """Return the last day of the previous month, relative to ``day``."""
    return day.replace(day=1) - timedelta(days=1)


def next_month_end(day: date) -> date:
    """Return the last day of the next month, relative to ``day``."""
    return previous_month_end(day.replace(day=1) + timedelta(days=62))
