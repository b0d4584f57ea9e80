"""Exact medians of slice averages by time of day.

Two flavours feed the two forecasts:

* ``time_of_day_median``: a frozen history.  Median of all (training)
  averages per ``(window_size, key, second_of_day)``.
* ``archive_median``: a point-in-time history.  For a slice ``t`` the median
  of the key's averages at ``t + 2W - k * 86400`` (``k >= 1``, not before
  ``dataset_start``), i.e. the forecast target's time of day on every earlier
  day.  History rows and probe rows at each target are sorted by day within
  their ``(window_size, key, second_of_day)``, and one pass keeps the earlier
  values in order.  A probe reads the middle of that list, so a day costs about
  the same after ten days as after ten years.  No pairs are materialised, and a
  group holds at most two rows per day.

Medians are exact (``percentile`` 0.5): the middle value, or the mean of the
two middle values for an even count.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import deque
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattflow.config import DATASET_START, SECONDS_PER_DAY
from wattflow.functions.slices import forecast_target, second_of_day


def time_of_day_median(averages: DataFrame, key: Sequence[str]) -> DataFrame:
    """``(window_size, *key, second_of_day, median_load)`` over all given averages."""
    return (averages
            .select("window_size", *key, second_of_day("slice").alias("second_of_day"),
                    "average_load")
            .groupBy("window_size", *key, "second_of_day")
            .agg(F.median("average_load").alias("median_load")))


def archive_median(averages: DataFrame, key: Sequence[str],
                   dataset_start: int = DATASET_START,
                   slices: DataFrame | None = None,
                   lookback_days: int | None = None,
                   carry: Sequence[str] = ()) -> DataFrame:
    """Point-in-time median of earlier days at each slice's forecast target.

    ``averages`` is the history ``(window_size, slice, *key, average_load)``.
    ``slices`` (default: the history's own slices) lists the
    ``(window_size, slice, *key)`` to evaluate.  Returns those rows with
    ``target`` and ``archive_median`` (null when there is no history).
    ``lookback_days`` optionally bounds the frame to that many earlier days.
    ``carry`` names columns of ``slices`` passed through to the output, which
    saves joining the result back to them.
    """
    # Slices before ``dataset_start`` are nulled rather than filtered out: a
    # filter on the slice would be pushed below the aggregation that produced
    # ``averages`` and give the history a plan of its own, while an unfiltered
    # history shares its shuffle with probes drawn from the same averages.
    source = averages if slices is None else slices
    fields = ("_time", "_v", "_probe", *carry)
    past = [F.col("slice"), F.when(F.col("slice") >= F.lit(int(dataset_start)), F.col("average_load")),
            F.lit(None).cast("bigint"), *[F.lit(None).cast(source.schema[c].dataType) for c in carry]]
    asked = [forecast_target("slice"), F.lit(None).cast("double"), F.col("slice"), *[F.col(c) for c in carry]]
    past, asked = ([c.alias(name) for c, name in zip(row, fields)] for row in (past, asked))
    if slices is None:                                       # both rows of a slice stay in its partition
        both = averages.select("window_size", *key, F.inline(F.array(F.struct(*past), F.struct(*asked))))
    else:
        both = averages.select("window_size", *key, *past).unionByName(slices.select("window_size", *key, *asked))
    group = ["window_size", *key, "_second"]
    # A probe comes before the history of its own day, which it must not see.
    in_time = Window.partitionBy(*group).orderBy("_time", F.col("_probe").isNull())
    ordered = both.withColumn("_second", second_of_day("_time")).withColumn("_place", F.row_number().over(in_time))
    result = T.StructType([*both.drop("_v").schema.fields, T.StructField("archive_median", T.DoubleType())])
    return (ordered.drop("_second").mapInArrow(_running_medians(lookback_days), result)
            .select("window_size", F.col("_probe").alias("slice"), *key,
                    F.col("_time").alias("target"), "archive_median", *carry))


def _running_medians(lookback_days: int | None):
    """Function over sorted batches: the probe rows with the median of the values before them in their group.

    A group begins at each ``_place`` 1.
    """
    reach = None if lookback_days is None else int(lookback_days) * SECONDS_PER_DAY

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values, queue = [], deque()              # sorted values; with a reach, also in order of time
        for batch in batches:
            if not batch.num_rows:
                continue
            starts = batch.column("_place").to_numpy() == 1
            is_probe = batch.column("_probe").is_valid()
            counts = batch.column("_v").is_valid().to_numpy(zero_copy_only=False)
            medians = []
            for new, time, value, count, probe in zip(
                    starts.tolist(), batch.column("_time").to_numpy().tolist(), batch.column("_v").to_numpy(zero_copy_only=False).tolist(),
                    counts.tolist(), is_probe.to_numpy(zero_copy_only=False).tolist()):
                if new:
                    values, queue = [], deque()
                if not probe:
                    if count:
                        insort(values, value)
                        if reach is not None:
                            queue.append((time, value))
                    continue
                while queue and queue[0][0] < time - reach:
                    del values[bisect_left(values, queue.popleft()[1])]
                n = len(values)
                medians.append(None if not n else values[n // 2] if n % 2 else 0.5 * values[n // 2 - 1] + 0.5 * values[n // 2])
            probes = batch.filter(is_probe).drop_columns(["_v", "_place"])
            yield probes.append_column("archive_median", pa.array(medians, pa.float64()))
    return run
