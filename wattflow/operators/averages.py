"""Tumbling-slice averages at plug and house level.

Plug average: plain mean of a plug's load readings in one slice (zeros,
negatives and repeated rows count).  House value: the *sum* of its plugs'
averages in that slice; a plug without readings adds nothing.

Readings are first summed by minute; the minutes are then rolled up to the
slices of all eight widths at once.  So a raw reading is touched once, however
dense the data, and only (sum, count) pairs are copied to the widths.  The minutes of a
plug, or those of a house's day, are brought together before that: a slice lies within one
day, so no copy is shuffled.  Sums are fixed-point (see ``functions.units``), which makes
the result independent of partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattflow.config import (HOUSE_KEY, PLUG_KEY, SECONDS_PER_DAY, UNIT_SCALE, WINDOWS,
                             check_windows)
from wattflow.functions.slices import slice_start, to_timestamp, window_seconds
from wattflow.functions.units import joined_parts, unit_parts, units_mean, units_sum, units_value
from wattflow.session import dealt


def plug_slice_averages(loads: DataFrame, windows: Sequence[int] = WINDOWS,
                        scale=UNIT_SCALE, by: Sequence[str] = (), level: str = "plug") -> DataFrame:
    """Plug averages for every width in ``windows``.

    ``loads`` holds load readings with epoch-second ``timestamp``.  ``by``
    names extra grouping columns (for example a train/test ``split``).
    Returns ``(*by, window_size, slice, house_id, household_id, plug_id,
    average_load, n)``; ``n`` is the number of readings averaged.  Rows come
    partitioned for what follows: by plug, or with ``level="house"`` by house and day.
    """
    windows = check_windows(windows)
    sizes = F.explode(F.array(*[F.lit(w) for w in windows])).alias("window_size")
    high, low = unit_parts("value", scale)
    minutes = (loads.groupBy(*by, slice_start("timestamp", F.lit(60)).alias("minute"), *PLUG_KEY)
               .agg(F.sum(high).alias("_high"), F.sum(low).alias("_low"), F.count(F.lit(1)).alias("_n")))
    # The day is a grouping column for houses, since Spark then knows that no slice is spread over partitions.
    day = [] if level == "plug" else ["_day"]
    together = (dealt(minutes, *PLUG_KEY) if level == "plug" else
                dealt(minutes.withColumn("_day", slice_start("minute", F.lit(SECONDS_PER_DAY))), *HOUSE_KEY, "_day"))
    grouped = (together.select("*", sizes)
               .withColumn("slice", slice_start("minute", window_seconds()))
               .groupBy(*by, "window_size", "slice", *PLUG_KEY, *day)
               .agg(joined_parts(F.sum("_high"), F.sum("_low"), scale).alias("_units"), F.sum("_n").alias("n")))
    return grouped.select(*by, "window_size", "slice", *PLUG_KEY, *day,
                          units_mean("_units", "n", scale).alias("average_load"), "n")


def house_slice_sums(plug_averages: DataFrame, scale=UNIT_SCALE,
                     by: Sequence[str] = ()) -> DataFrame:
    """House values: the sum of plug averages per ``(*by, window_size, slice, house_id)``."""
    day = [c for c in plug_averages.columns if c == "_day"]
    return (plug_averages
            .groupBy(*by, "window_size", "slice", *HOUSE_KEY, *day)
            .agg(units_value(units_sum("average_load", scale), scale).alias("average_load")).drop("_day"))


def slice_averages(loads: DataFrame, level: str, windows: Sequence[int] = WINDOWS,
                   scale=UNIT_SCALE, by: Sequence[str] = ()) -> DataFrame:
    """Slice averages at ``level`` (``"plug"`` or ``"house"``) for all widths."""
    plugs = plug_slice_averages(loads, windows, scale, by, level).drop("n")
    if level == "plug":
        return plugs
    if level == "house":
        return house_slice_sums(plugs, scale, by)
    raise ValueError(f"unknown level {level!r}")


def with_split(loads: DataFrame, train_end: int) -> DataFrame:
    """Tag raw rows ``train`` (timestamp < train_end) or ``test``.

    The split is on rows, so a slice straddling ``train_end`` is averaged on
    each side over its own rows.
    """
    return loads.withColumn(
        "split", F.when(F.col("timestamp") < F.lit(int(train_end)), F.lit("train"))
                  .otherwise(F.lit("test")))


def as_average_table(slices: DataFrame, value: str = "average_load",
                     by: Sequence[str] = ()) -> DataFrame:
    """Slice table to the stored layout: TIMESTAMP ``timestamp``, keys, value."""
    keys = [c for c in PLUG_KEY if c in slices.columns]
    return slices.select(*by, F.col("window_size").cast("int").alias("window_size"),
                         to_timestamp("slice").alias("timestamp"), *keys, value)


def from_average_table(table: DataFrame) -> DataFrame:
    """Stored average table (TIMESTAMP ``timestamp``) to a slice table."""
    keys = [c for c in PLUG_KEY if c in table.columns]
    return table.select("window_size", F.unix_seconds("timestamp").alias("slice"), *keys,
                        "average_load")


def latest_slice(loads: DataFrame, windows: Sequence[int] = WINDOWS) -> DataFrame:
    """Largest slice start per width over ``loads``: ``(window_size, max_slice)``.

    One global ``max(timestamp)`` feeds all widths (the floor is monotone), so
    this is a single tiny aggregate; no row at all when ``loads`` is empty.
    """
    windows = check_windows(windows)
    top = loads.agg(F.max("timestamp").alias("_max")).filter(F.col("_max").isNotNull())
    sizes = F.explode(F.array(*[F.lit(w) for w in windows])).alias("window_size")
    return (top.select(sizes, "_max")
            .select("window_size", slice_start("_max", window_seconds()).alias("max_slice")))


def latest_of_slices(slices: DataFrame) -> DataFrame:
    """Largest slice start per width of a slice table: ``(window_size, max_slice)``.

    One row per width, so it is safe to broadcast.  Meant for materialised
    slices (a checkpoint or a store): over a live aggregation the optimizer
    drops the inner aggregate for ``max`` and rescans the readings, where
    ``latest_slice`` of the loads is the cheaper plan.
    """
    return slices.groupBy("window_size").agg(F.max("slice").alias("max_slice"))


def closed_slices(loads: DataFrame, windows: Sequence[int] = WINDOWS) -> DataFrame:
    """Slices closed by a stream of load readings, gaps included.

    With ``m``/``M`` the first and last load time, the slices of width ``W``
    are every multiple ``t`` of ``W`` with ``floor(m/W)*W <= t`` and
    ``t + W <= M``.  A reading exactly at ``t + W`` closes ``t``.  The list is
    generated from the two bounds: first one row per day (spread over the
    cluster by a hash repartition), then the slices of each day, so no task
    expands the whole time span.
    """
    windows = check_windows(windows)
    bounds = (loads.agg(F.min("timestamp").alias("_lo"), F.max("timestamp").alias("_hi"))
              .filter(F.col("_lo").isNotNull()))
    sizes = F.explode(F.array(*[F.lit(w) for w in windows])).alias("window_size")
    per_size = bounds.select(sizes, "_lo", "_hi").withColumn("_w", window_seconds())
    first = slice_start("_lo", F.col("_w"))
    last = slice_start("_hi", F.col("_w")) - F.col("_w")
    day = F.lit(SECONDS_PER_DAY)
    days = (per_size
            .select("window_size", "_w", first.alias("_first"), last.alias("_last"))
            .filter(F.col("_last") >= F.col("_first"))
            .select("window_size", "_w", "_first", "_last",
                    F.explode(F.sequence(slice_start("_first", day),
                                         slice_start("_last", day), day)).alias("_day"))
            .repartition("window_size", "_day"))
    lo = F.greatest(F.col("_first"), F.col("_day"))
    hi = F.least(F.col("_last"), F.col("_day") + day - F.col("_w"))
    return days.select("window_size", F.explode(F.sequence(lo, hi, F.col("_w"))).alias("slice"))
