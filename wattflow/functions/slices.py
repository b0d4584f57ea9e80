"""Slice arithmetic on epoch seconds.

A slice of width ``w`` minutes is the half-open interval ``[t, t + 60w)``
with ``t`` a multiple of ``60w`` seconds since the epoch.  Everything is
integer arithmetic on BIGINT seconds, so results do not depend on the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattflow.config import SECONDS_PER_DAY


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def slice_start(ts, width_seconds) -> Column:
    """``floor(ts / W) * W`` for BIGINT seconds, correct for negative times too."""
    ts = _col(ts)
    width = width_seconds if isinstance(width_seconds, Column) else F.lit(int(width_seconds))
    return ts - F.pmod(ts, width)


def window_seconds(window_size="window_size") -> Column:
    """Slice width in seconds of a window-size column in minutes."""
    return _col(window_size).cast("bigint") * F.lit(60)


def second_of_day(ts) -> Column:
    """Second of the (UTC) day of an epoch-seconds column, 0..86399, as INT."""
    return F.pmod(_col(ts), F.lit(SECONDS_PER_DAY)).cast("int")


def forecast_target(slice_col, window_size="window_size") -> Column:
    """Start of the slice two widths after ``slice_col``."""
    return _col(slice_col) + F.lit(2) * window_seconds(window_size)


def to_timestamp(epoch) -> Column:
    """Epoch seconds to a TIMESTAMP of the same instant."""
    return F.timestamp_seconds(_col(epoch))


def epoch_seconds(ts) -> Column:
    """TIMESTAMP to BIGINT epoch seconds."""
    return F.unix_seconds(_col(ts))


def slice_columns(loads: DataFrame, window_size: int) -> DataFrame:
    """Slice start, forecast target, second of day and slices per day of each reading.

    ``loads`` needs ``id`` and ``timestamp`` (epoch seconds).  One output row
    per input row.
    """
    width = int(window_size) * 60
    start = slice_start("timestamp", width)
    return loads.select(
        "id", "timestamp",
        start.alias("slice_start"),
        (start + F.lit(2 * width)).alias("target"),
        second_of_day(start).alias("second_of_day"),
        F.lit(1440 // int(window_size)).cast("int").alias("slices_per_day"),
    )
