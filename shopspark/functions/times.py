"""Time expressions that do not depend on the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopspark.functions.rules import DEFAULT_AS_OF, period_days

_MICROS_PER_DAY = 86_400_000_000


def ts_lit(value: datetime | str | None) -> Column:
    """A timestamp literal; naive datetimes and ISO strings are read as UTC."""
    return F.lit(to_utc(value))


def to_utc(value: datetime | str | None) -> datetime:
    if value is None:
        return DEFAULT_AS_OF
    if isinstance(value, str):
        value = datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)


def utc_date(col: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(_MICROS_PER_DAY)).cast("int"))


def floor_minutes(col: Column | str, minutes: int) -> Column:
    """Floor a timestamp to a clock-aligned interval of ``minutes`` (UTC epoch aligned)."""
    c = F.col(col) if isinstance(col, str) else col
    step = minutes * 60_000_000
    micros = F.unix_micros(c)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))


def period_start(period: str | None, as_of: datetime | str | None = None,
                 since: datetime | str | None = None) -> datetime:
    """Lower bound of a named period before ``as_of``; ``since`` overrides it."""
    if since is not None:
        return to_utc(since)
    return to_utc(as_of) - timedelta(days=period_days(period))
