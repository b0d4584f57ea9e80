"""Live results beside the expected ones: the check of a running job against the batch.

The stored tables hold what the live job wrote.  The expected side is computed from
the readings of the test period, with medians frozen on the training period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattflow.config import TRAIN_END, UNIT_SCALE, WINDOWS, key_columns
from wattflow.operators import averages as avg
from wattflow.operators import forecasts as fc
from wattflow.plans.averages import loads_of
from wattflow.plans.forecasts import _level_sql, expected_forecast_sql
from wattflow.session import checkpointed
from wattflow.sources.tables import read_table

SERIES = ("live_load", "expected_load", "live_forecast", "expected_forecast")
KEY = ("level", "window_size", "timestamp", "house_id", "household_id", "plug_id")


def _points(table: DataFrame, level: str, value: str, series: str) -> DataFrame:
    """A stored or computed table as ``(*KEY, series, value)``."""
    ids = [F.col(c) if c in table.columns else F.lit(None).cast("int").alias(c) for c in KEY[3:]]
    return table.select(F.lit(level).alias("level"), F.col("window_size").cast("int").alias("window_size"),
                        "timestamp", *ids, F.lit(series).alias("series"), F.col(value).alias("value"))


def all_series(spark: SparkSession, folder: str, loads: DataFrame, windows=WINDOWS,
               train_end: int = TRAIN_END, scale=UNIT_SCALE,
               latest: DataFrame | None = None) -> dict[tuple[str, str], DataFrame]:
    """The four series of both levels, by ``(level, series)``, as ``(*KEY, series, value)``.

    ``latest`` is the last test slice of each width, by default that of ``loads``.
    The plug averages of both periods are aggregated once and written to the checkpoint
    folder; everything expected derives from them.
    """
    plugs = checkpointed(avg.plug_slice_averages(avg.with_split(loads, train_end), windows, scale, by=("split",)).drop("n"))
    houses = checkpointed(avg.house_slice_sums(plugs, scale, by=("split",)))
    if latest is None:
        latest = avg.latest_of_slices(plugs.filter("split = 'test'"))
    found = {}
    for level, slices in (("plug", plugs), ("house", houses)):
        test = slices.filter("split = 'test'").drop("split")
        forecast = fc.expected_forecast(slices, key_columns(level), latest)
        tables = {
            "live_load": (read_table(spark, folder, f"stored_{level}_averages"), "average_load"),
            "expected_load": (avg.as_average_table(test), "average_load"),
            "live_forecast": (read_table(spark, folder, f"stored_{level}_forecasts"), "forecast_load"),
            "expected_forecast": (avg.as_average_table(forecast, value="forecast_load"), "forecast_load"),
        }
        for series, (table, value) in tables.items():
            found[level, series] = _points(table, level, value, series)
    return found


def _union(frames) -> DataFrame:
    first, *others = frames
    for other in others:
        first = first.unionByName(other)
    return first


def forecast_overlay(spark: SparkSession, folder: str, **kw) -> DataFrame:
    """Do live averages and forecasts agree with the batch? One row per level, width, time and key.

    The series are stacked and grouped on their key, which aligns all four in one
    shuffle; a series without a value there is null.
    """
    points = _union(all_series(spark, folder, loads_of(spark, folder), **kw).values())
    return points.groupBy(*KEY).agg(*[
        F.max(F.when(F.col("series") == s, F.col("value"))).alias(s) for s in SERIES])


def dashboard_series(spark: SparkSession, folder: str, w: int = 60, house_id: int = 0,
                     household_id: int = 0, plug_id: int = 0, train_end: int = TRAIN_END) -> DataFrame:
    """The eight chart series of one plug and its house at width ``w``, in time order.

    Only readings of that house are aggregated; the last test slice, which bounds the
    expected forecasts, is that of all plugs.
    """
    loads = loads_of(spark, folder)
    latest = avg.latest_slice(loads.filter(F.col("timestamp") >= int(train_end)), [w])
    found = all_series(spark, folder, loads.filter(F.col("house_id") == int(house_id)), [w], train_end, latest=latest)
    names = {"live_load": "{}_average", "expected_load": "{}_average_expected",
             "live_forecast": "{}_forecast", "expected_forecast": "{}_forecast_expected"}
    chosen = (F.col("window_size") == int(w)) & (F.col("house_id") == int(house_id))
    plug = (F.col("household_id") == int(household_id)) & (F.col("plug_id") == int(plug_id))
    return _union(
        points.filter(chosen & plug if level == "plug" else chosen)
        .select(F.lit(names[series].format(level)).alias("series"), "timestamp", "value")
        for (level, series), points in found.items()).orderBy("series", "timestamp")


# --- DuckDB statements of the same results -------------------------------------------

def _all_series_sql() -> str:
    parts = []
    for level in ("plug", "house"):
        ids = "household_id, plug_id" if level == "plug" else "NULL::INT AS household_id, NULL::INT AS plug_id"
        head = f"SELECT '{level}' AS level, window_size::INT AS window_size,"
        parts += [
            f"{head} timestamp, house_id, {ids}, 'live_load' AS series, average_load AS value FROM stored_{level}_averages",
            f"{head} timestamp, house_id, {ids}, 'live_forecast', forecast_load FROM stored_{level}_forecasts",
            f"{head} to_timestamp(slice), house_id, {ids}, 'expected_load', average_load "
            f"FROM (WITH {_level_sql(level, 'timestamp >= 1378245601')} SELECT * FROM lvl)",
            f"{head} timestamp, house_id, {ids}, 'expected_forecast', forecast_load FROM ({expected_forecast_sql(level)})"]
    return "\nUNION ALL\n".join(parts)


FORECAST_OVERLAY_SQL = f"""
SELECT {', '.join(KEY)}, {', '.join(f"max(value) FILTER (series = '{s}') AS {s}" for s in SERIES)}
FROM ({_all_series_sql()}) GROUP BY ALL
"""

DASHBOARD_SERIES_SQL = f"""
SELECT level || CASE series WHEN 'live_load' THEN '_average' WHEN 'expected_load' THEN '_average_expected'
                            WHEN 'live_forecast' THEN '_forecast' ELSE '_forecast_expected' END AS series,
       timestamp, value
FROM ({_all_series_sql()})
WHERE window_size = 60 AND house_id = 0 AND (level = 'house' OR (household_id = 0 AND plug_id = 0))
"""
