"""Plugs whose median load lies above the median of all readings, in sliding windows.

A window of ``h`` hours ends at a full hour and holds the readings of the ``h`` hours
before it.  No window's readings are ever sorted or gathered:

* The median of all readings is found in two steps.  Counts by whole watt tell which watt
  holds the middle; only the distinct values within that watt are then ranked.
* Whether a plug's own median lies above it follows from how many of its readings do, and,
  when they are exactly half, from the two readings next to it.  So a plug needs four
  numbers a window, summed before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattflow.config import PLUG_KEY
from wattflow.functions.slices import slice_start

HOUR = 3600
WINDOW = ("window_hours", "window_end")


def _window_ends(windows: Sequence[int], last_hour: int) -> Column:
    """Every window that holds the hour starting at ``hour``, none ending after ``last_hour`` is over."""
    def of(hours: int) -> Column:
        last = F.least(F.col("hour") + hours * HOUR, F.lit(last_hour + HOUR))
        return F.transform(F.sequence(F.col("hour") + HOUR, last, F.lit(HOUR)),
                           lambda end: F.struct(F.lit(hours).alias("window_hours"), end.alias("window_end")))
    return F.explode(F.flatten(F.array(*[of(h) for h in windows])))


def overall_medians(loads: DataFrame, windows: Sequence[int], last_hour: int) -> DataFrame:
    """Exact median of all readings in each window: ``(window_hours, window_end, overall_median)``."""
    watt = F.floor("value").alias("watt")
    values = loads.groupBy(slice_start("timestamp", HOUR).alias("hour"), "value").agg(F.count(F.lit(1)).alias("n"))
    by_watt = (values.groupBy("hour", watt).agg(F.sum("n").alias("n"))
               .select(_window_ends(windows, last_hour).alias("w"), "watt", "n").select("w.*", "watt", "n")
               .groupBy(*WINDOW, "watt").agg(F.sum("n").alias("n")))
    whole = Window.partitionBy(*WINDOW)
    total = F.sum("n").over(whole)
    upto = F.sum("n").over(whole.orderBy("watt").rowsBetween(Window.unboundedPreceding, 0))
    middle = (by_watt
              .select(*WINDOW, "watt", (upto - F.col("n")).alias("before"), upto.alias("upto"),
                      F.floor((total + 1) / 2).alias("lower"), F.floor(total / 2 + 1).alias("upper"))
              .filter((F.col("upto") >= F.col("lower")) & (F.col("before") < F.col("upper"))))
    hours = F.explode(F.sequence(F.col("window_end") - F.col("window_hours") * HOUR, F.col("window_end") - HOUR, F.lit(HOUR)))
    near = (values.withColumn("watt", watt)
            .join(middle.select("*", hours.alias("hour")).drop("upto"), ["hour", "watt"])
            .groupBy(*WINDOW, "watt", "before", "lower", "upper", "value").agg(F.sum("n").alias("n")))
    in_watt = Window.partitionBy(*WINDOW, "watt").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    ranked = near.withColumn("rank", F.col("before") + F.sum("n").over(in_watt))
    at = [F.min(F.when(F.col("rank") >= F.col(place), F.col("value"))) for place in ("lower", "upper")]
    return ranked.groupBy(*WINDOW).agg(((at[0] + at[1]) / 2).alias("overall_median"))


def high_plugs(loads: DataFrame, medians: DataFrame, windows: Sequence[int]) -> DataFrame:
    """``(window_hours, window_end, overall_median, *plug, is_high)`` for each plug with readings in a window.

    The medians of the windows over an hour cut its loads into ranges.  Readings are summed
    by range first, as all of a range lie on one side of each median, and only the sums are
    copied to the windows.  ``medians`` is broadcast: it has one row per window, so the time
    span bounds it (a year of hourly windows is about 9 MB), however many readings there are.
    """
    hours = F.explode(F.sequence(F.col("window_end") - F.col("window_hours") * HOUR, F.col("window_end") - HOUR, F.lit(HOUR)))
    over_hour = F.broadcast(medians.select("*", hours.alias("hour")).groupBy("hour").agg(
        F.collect_list(F.struct(*WINDOW, "overall_median")).alias("marks")))
    marks_below = sum((F.when(F.get("marks", F.lit(i))["overall_median"] < F.col("value"), 1).otherwise(0)
                       for i in range(sum(windows))), F.lit(0))
    ranges = (loads.select(*PLUG_KEY, "value", slice_start("timestamp", HOUR).alias("hour")).join(over_hour, "hour")
              .groupBy(*PLUG_KEY, "hour", marks_below.alias("range"))
              .agg(F.count(F.lit(1)).alias("n"), F.min("value").alias("low"), F.max("value").alias("high")))
    above = F.col("low") > F.col("overall_median")
    sides = (ranges.join(over_hour, "hour").select(*PLUG_KEY, "n", "low", "high", F.inline("marks"))
             .groupBy(*WINDOW, "overall_median", *PLUG_KEY)
             .agg(F.sum("n").alias("n"), F.coalesce(F.sum(F.when(above, F.col("n"))), F.lit(0)).alias("above"),
                  F.max(F.when(~above, F.col("high"))).alias("under"), F.min(F.when(above, F.col("low"))).alias("over")))
    twice = 2 * F.col("above")
    between = (twice == F.col("n")) & ((F.col("under") + F.col("over")) / 2 > F.col("overall_median"))
    return sides.select(*WINDOW, "overall_median", *PLUG_KEY, ((twice > F.col("n")) | between).alias("is_high"))
