"""Median and forecast jobs over the ``readings`` table, at plug and house level."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattflow.config import (DATASET_START, HOUSE_KEY, PLUG_KEY, TRAIN_END, UNIT_SCALE,
                             WINDOWS, key_columns)
from wattflow.operators import averages as avg
from wattflow.operators import forecasts as fc
from wattflow.operators import load_model
from wattflow.operators import medians as md
from wattflow.plans.averages import loads_of
from wattflow.plans.sql_common import (WINDOW_SIZES_SQL, exact_median_sql, house_sums_sql,
                                       plug_averages_sql)
from wattflow.session import fresh_path


def time_of_day_median(spark: SparkSession, folder: str, level: str,
                       train_end: int = TRAIN_END, windows=WINDOWS, scale=UNIT_SCALE) -> DataFrame:
    """Exact median of training averages per width, key and second of day."""
    train_loads = loads_of(spark, folder).filter(F.col("timestamp") < F.lit(int(train_end)))
    train = avg.slice_averages(train_loads, level, windows, scale)
    return md.time_of_day_median(train, key_columns(level)).select(
        F.col("window_size").cast("int").alias("window_size"), *key_columns(level),
        "second_of_day", "median_load")


def plug_time_of_day_median(spark: SparkSession, folder: str, **kw) -> DataFrame:
    """Training-period median of plug averages by time of day."""
    return time_of_day_median(spark, folder, "plug", **kw)


def house_time_of_day_median(spark: SparkSession, folder: str, **kw) -> DataFrame:
    """Training-period median of house values by time of day."""
    return time_of_day_median(spark, folder, "house", **kw)


def expected_forecast(spark: SparkSession, folder: str, level: str, train_end: int = TRAIN_END,
                      windows=WINDOWS, scale=UNIT_SCALE) -> DataFrame:
    """Expected forecasts of the test period at ``level``."""
    loads = loads_of(spark, folder)
    slices = avg.slice_averages(avg.with_split(loads, train_end), level, windows, scale, by=("split",))
    latest = avg.latest_slice(loads.filter(F.col("timestamp") >= F.lit(int(train_end))), windows)
    out = fc.expected_forecast(slices, key_columns(level), latest)
    return avg.as_average_table(out, value="forecast_load")


def plug_forecast_expected(spark: SparkSession, folder: str, **kw) -> DataFrame:
    """Expected plug forecasts: test average blended with the training median."""
    return expected_forecast(spark, folder, "plug", **kw)


def house_forecast_expected(spark: SparkSession, folder: str, **kw) -> DataFrame:
    """Expected house forecasts: test value blended with the training median."""
    return expected_forecast(spark, folder, "house", **kw)


def learned_load_forecast(spark: SparkSession, folder: str, train_end: int = TRAIN_END,
                          windows=WINDOWS, scale=UNIT_SCALE) -> DataFrame:
    """Forecasts of the test period by a load model learned on the training days, for plugs and houses."""
    plugs = avg.plug_slice_averages(avg.with_split(loads_of(spark, folder), train_end), windows, scale, by=("split",)).drop("n")
    both = plugs.withColumn("level", F.lit("plug")).unionByName(
        avg.house_slice_sums(plugs, scale, by=("split",)).withColumn("level", F.lit("house")), allowMissingColumns=True)
    path = fresh_path(spark, "forecast-inputs")
    load_model.forecast_inputs(both).write.parquet(path)
    inputs = spark.read.parquet(path)
    found = load_model.learned_forecast(inputs, load_model.fit_weights(inputs))
    return found.select("level", "window_size", F.timestamp_seconds("target").alias("timestamp"), *PLUG_KEY, "forecast_load")


def archive_median(spark: SparkSession, folder: str, level: str,
                   dataset_start: int = DATASET_START, windows=WINDOWS,
                   scale=UNIT_SCALE) -> DataFrame:
    """Point-in-time median at each slice's forecast target over earlier days."""
    key = key_columns(level)
    slices = avg.slice_averages(loads_of(spark, folder), level, windows, scale)
    med = md.archive_median(slices, key, dataset_start)
    return avg.as_average_table(med, value="archive_median")


def plug_archive_median(spark: SparkSession, folder: str, **kw) -> DataFrame:
    """Per plug slice: median of the plug's earlier days at the target's time of day."""
    return archive_median(spark, folder, "plug", **kw)


def house_archive_median(spark: SparkSession, folder: str, **kw) -> DataFrame:
    """Per house slice: median of the house's earlier days at the target's time of day."""
    return archive_median(spark, folder, "house", **kw)


def online_forecast(spark: SparkSession, folder: str, level: str,
                    dataset_start: int = DATASET_START, windows=WINDOWS,
                    scale=UNIT_SCALE) -> DataFrame:
    """Online forecasts two slices ahead, with first-day warm-up."""
    slices = avg.slice_averages(loads_of(spark, folder), level, windows, scale)
    out = fc.online_forecast(slices, key_columns(level), dataset_start)
    return avg.as_average_table(out, value="forecast_load")


def plug_forecast_online(spark: SparkSession, folder: str, **kw) -> DataFrame:
    """Online plug forecasts."""
    return online_forecast(spark, folder, "plug", **kw)


def house_forecast_online(spark: SparkSession, folder: str, **kw) -> DataFrame:
    """Online house forecasts."""
    return online_forecast(spark, folder, "house", **kw)


# --- DuckDB statements of the same results -------------------------------------------

def _level_sql(level: str, loads_filter: str = "", by: str = "") -> str:
    """CTEs ``loads``, ``plug_avg`` and ``lvl`` (slice table at ``level``)."""
    split = (", CASE WHEN timestamp < 1378245601 THEN 'train' ELSE 'test' END AS split"
             if by else "")
    ctes = (f"loads AS (SELECT *{split} FROM readings WHERE property = 1 AND value IS NOT NULL"
            f"{(' AND ' + loads_filter) if loads_filter else ''}),\n"
            f"plug_avg AS ({plug_averages_sql(by='l.split' if by else '')})")
    if level == "plug":
        return ctes + ",\nlvl AS (SELECT * FROM plug_avg)"
    return ctes + f",\nlvl AS ({house_sums_sql(by='split' if by else '')})"


def _keys_sql(level: str, alias: str) -> str:
    return ", ".join(f"{alias}.{k}" for k in (PLUG_KEY if level == "plug" else HOUSE_KEY))


def _join_keys_sql(level: str, a: str, b: str) -> str:
    return " AND ".join(f"{a}.{k} = {b}.{k}" for k in (PLUG_KEY if level == "plug" else HOUSE_KEY))


def time_of_day_median_sql(level: str) -> str:
    return f"""
WITH {_level_sql(level, "timestamp < 1378245601")}
SELECT window_size::INT AS window_size, {_keys_sql(level, 'lvl')},
       (((slice % 86400) + 86400) % 86400)::INT AS second_of_day,
       {exact_median_sql('average_load')} AS median_load
FROM lvl GROUP BY ALL
"""


def expected_forecast_sql(level: str) -> str:
    return f"""
WITH {_level_sql(level, by="split")},
train AS (SELECT * FROM lvl WHERE split = 'train'),
test AS (SELECT * FROM lvl WHERE split = 'test'),
med AS (SELECT window_size, {_keys_sql(level, 'train')},
               ((slice % 86400) + 86400) % 86400 AS sod,
               {exact_median_sql('average_load')} AS m
        FROM train GROUP BY ALL),
latest AS (SELECT window_size, max(slice) AS mx FROM test GROUP BY window_size)
SELECT t.window_size::INT AS window_size,
       to_timestamp(t.slice + 2 * t.window_size * 60) AS timestamp,
       {_keys_sql(level, 't')}, (t.average_load + med.m) / 2 AS forecast_load
FROM test t
JOIN med ON med.window_size = t.window_size AND {_join_keys_sql(level, 'med', 't')}
        AND med.sod = (((t.slice + 2 * t.window_size * 60) % 86400) + 86400) % 86400
JOIN latest x ON x.window_size = t.window_size
WHERE t.slice + 2 * t.window_size * 60 <= x.mx
"""


def archive_median_sql(level: str) -> str:
    return f"""
WITH {_level_sql(level)},
pairs AS (
  SELECT p.window_size, p.slice, {_keys_sql(level, 'p')}, h.average_load AS hv
  FROM lvl p LEFT JOIN lvl h
    ON h.window_size = p.window_size AND {_join_keys_sql(level, 'h', 'p')}
   AND h.slice >= 1377986401
   AND h.slice <= p.slice + 2 * p.window_size * 60 - 86400
   AND (p.slice + 2 * p.window_size * 60 - h.slice) % 86400 = 0)
SELECT window_size::INT AS window_size, to_timestamp(slice) AS timestamp,
       {_keys_sql(level, 'pairs')},
       CASE WHEN count(hv) = 0 THEN NULL ELSE {exact_median_sql('hv')} END AS archive_median
FROM pairs GROUP BY ALL
"""


def online_forecast_sql(level: str) -> str:
    return f"""
WITH {_level_sql(level)},
pairs AS (
  SELECT p.window_size, p.slice, {_keys_sql(level, 'p')}, p.average_load, h.average_load AS hv
  FROM lvl p JOIN lvl h
    ON h.window_size = p.window_size AND {_join_keys_sql(level, 'h', 'p')}
   AND h.slice >= 1377986401
   AND h.slice <= p.slice + 2 * p.window_size * 60 - 86400
   AND (p.slice + 2 * p.window_size * 60 - h.slice) % 86400 = 0
  WHERE p.slice >= 1377986401 + 86400),
blended AS (
  SELECT window_size, slice, {_keys_sql(level, 'pairs')},
         (any_value(average_load) + {exact_median_sql('hv')}) / 2 AS forecast_load
  FROM pairs GROUP BY window_size, slice, {_keys_sql(level, 'pairs')}),
warm AS (SELECT window_size, slice, {_keys_sql(level, 'lvl')}, average_load AS forecast_load
         FROM lvl WHERE slice < 1377986401 + 86400),
u AS (SELECT * FROM blended UNION ALL SELECT * FROM warm)
SELECT window_size::INT AS window_size, to_timestamp(slice + 2 * window_size * 60) AS timestamp,
       {_keys_sql(level, 'u')}, forecast_load
FROM u
"""


PLUG_TIME_OF_DAY_MEDIAN_SQL = time_of_day_median_sql("plug")
HOUSE_TIME_OF_DAY_MEDIAN_SQL = time_of_day_median_sql("house")
PLUG_FORECAST_EXPECTED_SQL = expected_forecast_sql("plug")
HOUSE_FORECAST_EXPECTED_SQL = expected_forecast_sql("house")
PLUG_ARCHIVE_MEDIAN_SQL = archive_median_sql("plug")
HOUSE_ARCHIVE_MEDIAN_SQL = archive_median_sql("house")
PLUG_FORECAST_ONLINE_SQL = online_forecast_sql("plug")
HOUSE_FORECAST_ONLINE_SQL = online_forecast_sql("house")
