"""Time conversions shared by the feed loaders."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch milliseconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59.999Z: the instants a
# timestamp column can hold.
MIN_EPOCH_MS = -62135596800000
MAX_EPOCH_MS = 253402300799999


def wall_clock(value) -> Column:
    """A TIMESTAMP_NTZ literal for a naive ``datetime`` (or ISO text), read as wall-clock
    time whatever the session or machine time zone."""
    text = value.isoformat(sep=" ") if hasattr(value, "isoformat") else str(value)
    return F.lit(text).cast("timestamp_ntz")


def epoch_ms_in_range(ms: Column) -> Column:
    return ms.between(F.lit(MIN_EPOCH_MS), F.lit(MAX_EPOCH_MS))


def epoch_ms_to_local(ms: Column, tz: str) -> Column:
    """Epoch milliseconds (UTC) as a wall-clock TIMESTAMP_NTZ in zone ``tz``.

    Independent of the session time zone; out-of-range values give NULL.
    """
    utc = F.timestamp_add(
        "MILLISECOND", ms, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    )
    local = F.convert_timezone(F.lit("UTC"), F.lit(tz), utc)
    return F.when(epoch_ms_in_range(ms), local)


def clock_hour(ts: Column) -> Column:
    """A wall-clock time cut to its hour. Unlike ``date_trunc`` the result stays without a time
    zone, so hours that a session's zone skips or repeats remain apart."""
    return ts - F.make_dt_interval(F.lit(0), F.lit(0), F.minute(ts), F.date_part(F.lit("SECOND"), ts))


def day_bounds(dia: Column) -> tuple[Column, Column]:
    """``[dia 00:00, next day 00:00)`` as TIMESTAMP_NTZ columns."""
    lower = dia.cast("timestamp_ntz")
    upper = F.date_add(dia, 1).cast("timestamp_ntz")
    return lower, upper


def calendar(spark, start, end):
    """One row per calendar day ``dia`` from ``start`` to ``end`` inclusive.

    ``start`` and ``end`` are dates or date columns of a one-row frame; built with
    ``sequence`` so no day list passes through the driver.
    """
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("dia")
    )
