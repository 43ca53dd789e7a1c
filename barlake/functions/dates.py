"""Date and time helpers. Timestamps are TIMESTAMP_NTZ in UTC, so results do not depend on the session time zone."""

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

ONE_DAY = timedelta(days=1)


def get_date_range(start_date: date, end_date: date) -> list[date]:
    """Return every calendar date from ``start_date`` to ``end_date``, inclusive."""
    return [
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    ]


def with_prior_days(dates: Iterable[date]) -> set[date]:
    """Return each date and the day before it: the inputs needed to compute their daily returns."""
    return {day for base_date in dates for day in (base_date - ONE_DAY, base_date)}


def with_next_days(dates: Iterable[date]) -> set[date]:
    """Return each date and the day after it: the dates whose daily returns they affect."""
    return {day for base_date in dates for day in (base_date, base_date + ONE_DAY)}


def _format_date_literals(dates: Iterable[date]) -> str:
    return ", ".join(f"DATE '{day.isoformat()}'" for day in sorted(set(dates)))


def is_in_dates(column: str, dates: Iterable[date]) -> Column:
    """Build a filter on date literals, which lets Spark prune partitions and skip row groups."""
    literals = _format_date_literals(dates)
    return F.expr(f"{column} IN ({literals})") if literals else F.lit(False)


def explode_dates(dates: Iterable[date]) -> Column:
    """Explode each row into one row per distinct date."""
    return F.explode(
        F.expr(f"CAST(array({_format_date_literals(dates)}) AS ARRAY<DATE>)")
    )


def explode_date_range(start_date: Column, end_date: Column) -> Column:
    """Explode each row into one row per day in the inclusive range. A null or reversed range yields no rows."""
    return F.explode(F.when(start_date <= end_date, F.sequence(start_date, end_date)))


def truncate_to_month(column: str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(column, "month")


def is_weekend(column: str) -> Column:
    return F.weekday(column) >= 5


def utc_from_micros(micros_expr: str) -> Column:
    """Convert a SQL expression in epoch microseconds to a TIMESTAMP_NTZ in UTC."""
    return F.expr(
        f"TIMESTAMP_NTZ '1970-01-01' + ({micros_expr}) * INTERVAL '0.000001' SECOND"
    )


def utc_now() -> Column:
    """Return the start time of the current query in UTC."""
    return utc_from_micros("unix_micros(now())")


def format_iso_timestamp(timestamp_expr: str) -> Column:
    """Format a timestamp for the raw layer: ISO 8601 with six fractional digits, omitted when all zero."""
    iso_expr = f"replace(CAST({timestamp_expr} AS STRING), ' ', 'T')"
    return F.expr(f"rpad({iso_expr}, IF(contains({iso_expr}, '.'), 26, 19), '0')")
