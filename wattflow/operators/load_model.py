"""A load model learned from the training days, forecasting two slices ahead.

A forecast weighs four loads, each known when its slice ends:

* the slice's own average;
* the median of the training days at the target's time of day;
* the mean of the training days over the target's hour of the day, which is steadier where
  single slices have few readings;
* the usual (median) load of the plug or house.

The weights are those with the least absolute error on the training days, fitted per level and
width by reweighted least squares.  Each pass over the examples is one aggregation on the cluster
that returns a few sums per level and width.  An example's own outcome is left out of the loads
that explain it, so the weights suit days that the model has not seen.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattflow.config import PLUG_KEY
from wattflow.functions.slices import forecast_target, second_of_day

SERIES = ("level", "window_size", *PLUG_KEY)
LOADS = ("own", "same_time", "same_hour", "usual")
BLEND = np.array([0.5, 0.5, 0.0, 0.0])      # where the fit starts, and stays without examples
BLEND_EXAMPLES = 50                         # how many examples the blend counts as
PASSES = 10
LEAST_ERROR = 0.05                          # watts; smaller errors count as this when examples are weighed


def _median_without(days: str, left_out: str) -> Column:
    """Median of a sorted array, less one occurrence of ``left_out`` where that is not null; null if none is left."""
    place = F.coalesce(F.array_position(days, F.col(left_out)), F.lit(0))
    n = F.size(days) - F.when(place > 0, 1).otherwise(0)

    def at(i: Column) -> Column:
        return F.get(days, (i + F.when((place > 0) & (i >= place - 1), 1).otherwise(0)).cast("int"))
    return F.when(n > 0, (at(F.floor((n - 1) / 2)) + at(F.floor(n / 2))) / 2)


def forecast_inputs(averages: DataFrame) -> DataFrame:
    """One row per slice average: its series, ``target``, the four ``LOADS``, and for training slices the ``actual`` load.

    ``averages`` holds ``split`` (``train`` or ``test``), the series, ``slice`` and ``average_load``.
    Missing history falls back to the next broader load, at last to the slice's own.  History and
    slices are shuffled once, by series; a series has one row per slice, so the time span bounds it.
    """
    past = averages.filter(F.col("split") == "train").select(
        *SERIES, F.col("slice").alias("target"), F.col("average_load").alias("past"),
        F.lit(None).cast("string").alias("split"), F.lit(None).cast("double").alias("own"))
    asked = averages.select(*SERIES, forecast_target("slice").alias("target"), F.lit(None).cast("double").alias("past"),
                            "split", F.col("average_load").alias("own"))
    both = (past.unionByName(asked).repartition(*SERIES).withColumn("second", second_of_day("target"))
            .withColumn("hour", F.floor(F.col("second") / 3600)))
    series = Window.partitionBy(*SERIES)
    hour, time, moment = (Window.partitionBy(*SERIES, c) for c in ("hour", "second", "target"))
    known = (both
             .withColumn("usual", F.median("past").over(series))
             .withColumn("hour_sum", F.sum("past").over(hour)).withColumn("hour_count", F.count("past").over(hour))
             .withColumn("days", F.sort_array(F.collect_list("past").over(time)))
             .withColumn("actual", F.when(F.col("split") == "train", F.max("past").over(moment)))
             .filter(F.col("split").isNotNull()))
    others = F.col("hour_count") - F.when(F.col("actual").isNull(), 0).otherwise(1)
    usual = F.coalesce("usual", "own")
    same_hour = F.coalesce(F.when(others > 0, (F.col("hour_sum") - F.coalesce("actual", F.lit(0.0))) / others), usual)
    return known.select(*SERIES, "split", "target", "actual", "own",
                        F.coalesce(_median_without("days", "actual"), same_hour).alias("same_time"),
                        same_hour.alias("same_hour"), usual.alias("usual"))


def _forecast(inputs: DataFrame, weights: dict[tuple[str, int], np.ndarray], name: str) -> DataFrame:
    """``inputs`` with the forecast by the weights of each row's level and width, or else by the blend.

    The weights are a table of one row per level and width, not literals, so Spark compiles a pass only once.
    """
    columns = [f"_weight{i}" for i in range(len(LOADS))]
    rows = [(level, width, *map(float, values)) for (level, width), values in weights.items()]
    table = inputs.sparkSession.createDataFrame(
        rows, ", ".join(["level string", "window_size int", *[f"{c} double" for c in columns]]))
    terms = [F.coalesce(c, F.lit(float(b))) * F.col(load) for c, b, load in zip(columns, BLEND, LOADS)]
    return inputs.join(F.broadcast(table), ["level", "window_size"], "left").withColumn(name, sum(terms[1:], terms[0])).drop(*columns)


def fit_weights(inputs: DataFrame, passes: int = PASSES) -> dict[tuple[str, int], np.ndarray]:
    """Weights of the four loads per level and width, from the rows with an ``actual`` load.

    ``inputs`` is read once a pass, so it should be a written table.
    """
    examples = _forecast(inputs.filter(F.col("actual").isNotNull()), {}, "blend")
    pairs = [(i, j) for i in range(len(LOADS)) for j in range(i, len(LOADS))]
    weights: dict[tuple[str, int], np.ndarray] = {}
    pulls: dict[tuple[str, int], np.ndarray] = {}       # toward the blend, as strong as some examples with its errors
    # Dividing squares by the last pass's error turns them into absolute errors.
    share = 1 / F.greatest(F.abs(F.col("actual") - F.col("forecast")), F.lit(LEAST_ERROR))
    for _ in range(passes):
        sums = _forecast(examples, weights, "forecast").withColumn("share", share).groupBy("level", "window_size").agg(
            F.count(F.lit(1)).alias("n"),
            *[F.sum(F.col("share") * F.col(LOADS[i]) * F.col(LOADS[j])).alias(f"p{i}{j}") for i, j in pairs],
            *[F.sum(F.col("share") * F.col(c) * (F.col("actual") - F.col("blend"))).alias(f"e{i}") for i, c in enumerate(LOADS)])
        for r in sums.collect():
            square = np.zeros((len(LOADS), len(LOADS)))
            for i, j in pairs:
                square[i, j] = square[j, i] = r[f"p{i}{j}"]
            pull = pulls.setdefault((r.level, r.window_size), np.diag(np.diag(square)) * BLEND_EXAMPLES / r.n)
            error = np.array([r[f"e{i}"] for i in range(len(LOADS))])
            weights[r.level, r.window_size] = BLEND + np.linalg.lstsq(square + pull, error, rcond=None)[0]
    return weights


def learned_forecast(inputs: DataFrame, weights: dict[tuple[str, int], np.ndarray]) -> DataFrame:
    """Forecasts ``(*SERIES, target, forecast_load)`` of the test slices."""
    return _forecast(inputs.filter(F.col("split") == "test"), weights, "forecast_load").select(*SERIES, "target", "forecast_load")
