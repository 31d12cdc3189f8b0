"""UTC date arithmetic that is independent of the session time zone, and run timestamp formatting."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

REPORT_TIMESTAMP_FORMAT = "%Y-%m-%d %H:%M"
EXPORT_TIMESTAMP_FORMAT = "%Y%m%d_%H%M%S"


def utc_date(moment: Column | str) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(moment) / 86400).cast("int"))


def utc_hour(moment: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(moment) / 3600) * 3600)


def format_run_time(run_time: datetime, time_format: str) -> str:
    """Format a run time in UTC. A naive datetime is assumed to be UTC."""
    return (run_time.astimezone(UTC) if run_time.tzinfo else run_time).strftime(
        time_format
    )
