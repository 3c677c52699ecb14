"""Time columns.

Epochs arrive as DOUBLE seconds since 1970 UTC.  Every conversion here is
zone-free: timestamps are ``TIMESTAMP_NTZ`` holding UTC wall-clock time, and
buckets are computed from their fields, so results never depend on the
session time zone (``date_trunc`` on an NTZ value returns a zoned timestamp,
which a non-UTC session would shift).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400


def _epoch_ntz() -> Column:
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def whole_seconds(epoch: Column) -> Column:
    """Epoch rounded half away from zero to whole seconds, as BIGINT.

    Casting alone would truncate; NaN or out-of-range values become NULL.
    """
    return F.round(epoch).try_cast("long")


def seconds_to_timestamp(seconds: Column) -> Column:
    """Whole epoch seconds to a zoneless UTC timestamp."""
    return F.timestamp_add("SECOND", seconds, _epoch_ntz())


def epoch_to_timestamp(epoch: Column) -> Column:
    """Float epoch to a whole-second ``TIMESTAMP_NTZ``; NULL stays NULL."""
    return seconds_to_timestamp(whole_seconds(epoch))


def timestamp_to_seconds(ts: Column) -> Column:
    """Zoneless timestamp back to epoch seconds (BIGINT)."""
    return F.timestamp_diff("SECOND", _epoch_ntz(), ts)


def ingest_latency(posted: Column, ingested: Column) -> Column:
    """Seconds between two separately rounded epochs; may be negative."""
    return whole_seconds(ingested) - whole_seconds(posted)


def truncate_hour(ts: Column) -> Column:
    """Zoneless timestamp truncated to the start of its hour."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts),
                                F.lit(0), F.lit(0))


def truncate_day(ts: Column) -> Column:
    """Zoneless timestamp truncated to midnight, kept as a timestamp."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.lit(0),
                                F.lit(0), F.lit(0))


def time_bucket(ts: Column, unit: str) -> Column:
    """Truncate a zoneless timestamp to ``"hour"`` or ``"day"``."""
    if unit == "hour":
        return truncate_hour(ts)
    if unit == "day":
        return truncate_day(ts)
    raise ValueError(f"unsupported unit {unit!r}")


def epoch_hour(epoch: Column) -> Column:
    """Hour bucket of a float epoch: rounded to whole seconds, then truncated."""
    seconds = whole_seconds(epoch)
    return seconds_to_timestamp(seconds - F.pmod(seconds, F.lit(SECONDS_PER_HOUR)))


def epoch_date(epoch: Column) -> Column:
    """UTC calendar date of a raw float epoch."""
    return F.date_from_unix_date(F.floor(epoch / SECONDS_PER_DAY).try_cast("int"))


def utc_date(ts: Column) -> Column:
    """Calendar date of a zoneless UTC timestamp."""
    return ts.cast("date")


def hours_between(start: Column, end: Column) -> Column:
    """Whole hours from ``start`` to ``end`` (both zoneless timestamps)."""
    return F.timestamp_diff("HOUR", start, end)


def ingest_epoch(fetched_at: Column | None = None) -> Column:
    """The collector's clock for a row: the landed fetch time, else now."""
    if fetched_at is not None:
        return fetched_at
    return F.unix_micros(F.current_timestamp()) / F.lit(1e6)
