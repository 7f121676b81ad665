"""Date and timestamp expressions, all independent of the session time zone."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    col,
    current_timestamp,
    datediff,
    expr,
    extract,
    hour,
    lit,
    minute,
    month,
    timestamp_add,
    trunc,
    unix_date,
    unix_micros,
    year,
)

EPOCH = date(1970, 1, 1)

DateLike = Column | str | date


def to_column(day: DateLike) -> Column:
    """Convert a Column, column name or Python date to a Column."""
    if isinstance(day, date):
        return lit(day)
    return col(day) if isinstance(day, str) else day


def days_between(start: DateLike, end: DateLike) -> Column:
    """Return the number of days from ``start`` to ``end``, negative if ``end`` is earlier."""
    return datediff(to_column(end), to_column(start))


def month_start(day: DateLike) -> Column:
    """Return the first day of the month as a date."""
    return trunc(to_column(day), "month")


def is_in_dates(date_col: str, dates: Iterable[date]) -> Column:
    """Check whether a date is in ``dates``. One SQL string avoids a JVM call per element."""
    literals = ", ".join(f"DATE '{day.isoformat()}'" for day in dates)
    return expr(f"{date_col} IN ({literals})") if literals else lit(False)


def month_number(day: DateLike) -> Column:
    """Return the number of calendar months since January 1970."""
    day = to_column(day)
    return (year(day) - EPOCH.year) * 12 + month(day) - 1


def month_from_number(epoch_months: Column | str) -> Column:
    """Convert a ``month_number`` value back to the first day of that month."""
    return add_months(lit(EPOCH), epoch_months)


def midnight(day: DateLike) -> Column:
    """Return the start of a day as a ``timestamp_ntz``."""
    return to_column(day).cast("timestamp_ntz")


def hour_start(ts_col: str) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour.

    ``date_trunc`` would convert via the session time zone and shift hours around DST transitions.
    """
    return timestamp_add("HOUR", hour(ts_col), midnight(col(ts_col).cast("date")))


def ntz_epoch_seconds(ts_col: str) -> Column:
    """Convert a ``timestamp_ntz`` to epoch seconds, preserving order across DST transitions."""
    hours = unix_date(col(ts_col).cast("date")).cast("long") * 24 + hour(ts_col)
    return (hours * 60 + minute(ts_col)) * 60 + extract(lit("second"), ts_col).cast(
        "double"
    )


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a timezone-aware timestamp to a ``timestamp_ntz`` in UTC."""
    return timestamp_add("MICROSECOND", unix_micros(timestamp), midnight(EPOCH))


def utc_now() -> Column:
    """Return the query start time in UTC, used as the insert timestamp for new rows."""
    return to_utc_ntz(current_timestamp())
