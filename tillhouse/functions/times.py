"""Helpers for timezone-naive timestamps. Nothing here depends on the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import expr

from tillhouse.model import AS_OF_PLACEHOLDER


def utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


def timestamp_sql(dt: datetime) -> str:
    return f"timestamp_ntz'{dt.isoformat(sep=' ')}'"


def timestamp(dt: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal. ``F.lit`` would interpret the value in the local time zone and shift it."""
    return expr(timestamp_sql(dt))


def bind_as_of(sql: str, as_of: datetime) -> str:
    """Substitute ``as_of`` for the current-time placeholder in a model rule or default."""
    return sql.replace(AS_OF_PLACEHOLDER, timestamp_sql(as_of))


def iso_timestamp_sql(column: str) -> str:
    """Return SQL that formats a timestamp as ISO-8601, with six-digit fractional seconds only if nonzero."""
    iso_string = f"replace(CAST({column} AS string), ' ', 'T')"
    return f"IF(contains({iso_string}, '.'), rpad({iso_string}, instr({iso_string}, '.') + 6, '0'), {iso_string})"


def truncate_to_month(column: str) -> Column:
    """Return the first day of a timestamp's month."""
    return expr(f"trunc(CAST({column} AS date), 'month')")


def seconds_between(start: str, end: str) -> Column:
    """Return the exact seconds from ``start`` to ``end``, as a decimal with microsecond precision."""
    return expr(f"CAST({end} - {start} AS decimal(18,6))")
