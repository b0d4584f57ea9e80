"""Forecasts two slices ahead.

Both forecasts stamp a slice ``t``'s forecast at ``target = t + 2W`` and blend
the slice average ``a`` with a median ``m`` of the key's history at the
target's time of day: ``(a + m) / 2``; no row when there is no median.

* Online (``online_forecast``): the median is point-in-time (earlier days
  only, see ``medians.archive_median``) and the first day is warm-up, where
  the forecast is ``a`` itself.
* Expected (``expected_forecast``): the median is frozen on the training
  period, there is no warm-up, and targets after the last test slice of a
  width are dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattflow.config import DATASET_START, SECONDS_PER_DAY
from wattflow.functions.slices import forecast_target, second_of_day
from wattflow.operators.medians import archive_median


def online_forecast(averages: DataFrame, key: Sequence[str],
                    dataset_start: int = DATASET_START,
                    history: DataFrame | None = None,
                    lookback_days: int | None = None) -> DataFrame:
    """Online forecasts ``(window_size, slice=target, *key, forecast_load)``.

    ``averages`` are the slices to forecast from; ``history`` (default: the
    same averages) supplies the medians.  Warm-up slices
    (``t < dataset_start + 86400``) forecast their own average.  Every slice
    is probed in the one median window and warm-up is decided afterwards:
    splitting the slices first would put a different filter below each branch
    and make Spark aggregate the readings once per branch.
    """
    warm = F.col("slice") < F.lit(int(dataset_start) + SECONDS_PER_DAY)
    medians = archive_median(averages if history is None else history, key, dataset_start,
                             slices=None if history is None else averages,
                             lookback_days=lookback_days, carry=("average_load",))
    blended = (F.col("average_load") + F.col("archive_median")) / F.lit(2)
    return (medians
            .filter(warm | F.col("archive_median").isNotNull())
            .select("window_size", F.col("target").alias("slice"), *key,
                    F.when(warm, F.col("average_load")).otherwise(blended).alias("forecast_load")))


def expected_forecast(averages: DataFrame, key: Sequence[str], latest: DataFrame) -> DataFrame:
    """Expected forecasts ``(window_size, slice=target, *key, forecast_load)``.

    ``averages`` holds both periods, told apart by ``split`` (``train`` or ``test``).
    Training slices meet the test slices that aim at their time of day in one window, so
    the averages are computed and shuffled once.  ``latest`` is ``(window_size,
    max_slice)`` of the test period, one row per width; it is broadcast (its size is
    bounded by the number of widths).
    """
    test = F.col("split") == F.lit("test")
    placed = averages.select(
        "window_size", *key, "average_load",
        F.when(test, forecast_target("slice")).alias("target"),
        second_of_day(F.when(test, forecast_target("slice")).otherwise(F.col("slice"))).alias("second_of_day"))
    history = F.when(F.col("target").isNull(), F.col("average_load"))
    same_time = Window.partitionBy("window_size", *key, "second_of_day")
    probes = placed.withColumn("median_load", F.median(history).over(same_time)).filter(
        F.col("target").isNotNull() & F.col("median_load").isNotNull())
    bounded = probes.join(F.broadcast(latest), "window_size", "inner").filter(
        F.col("target") <= F.col("max_slice"))
    return bounded.select(
        "window_size", F.col("target").alias("slice"), *key,
        ((F.col("average_load") + F.col("median_load")) / F.lit(2)).alias("forecast_load"))
