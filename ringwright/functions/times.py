"""Truncate timestamps in UTC, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def _floor_seconds_sql(timestamp: str, interval_seconds: int) -> str:
    return f"(unix_seconds({timestamp}) - pmod(unix_seconds({timestamp}), {interval_seconds}))"


def truncate_to_utc_minute(timestamp: str) -> Column:
    """Truncate a timestamp to the start of its minute."""
    return expr(f"timestamp_seconds({_floor_seconds_sql(timestamp, 60)})")


def truncate_to_utc_month(timestamp: str) -> Column:
    """Return the first day of the timestamp's UTC month as a date."""
    return expr(
        f"trunc(date_from_unix_date(int({_floor_seconds_sql(timestamp, 86400)} DIV 86400)), 'month')"
    )
