"""Measurement and slice-average jobs over the ``readings`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattflow.config import TRAIN_END, UNIT_SCALE, WINDOWS, check_windows
from wattflow.functions.slices import slice_columns as _slice_columns
from wattflow.functions.slices import to_timestamp
from wattflow.operators import averages as avg
from wattflow.operators.readings import load_readings
from wattflow.operators.readings import measurements as _measurements
from wattflow.plans.sql_common import (LOADS_SQL, WINDOW_SIZES_SQL, house_sums_sql,
                                       plug_averages_sql)
from wattflow.session import fresh_path
from wattflow.sources.tables import read_table


def readings_table(spark: SparkSession, folder: str) -> DataFrame:
    """The readings table."""
    return read_table(spark, folder, "readings")


def loads_of(spark: SparkSession, folder: str) -> DataFrame:
    return load_readings(readings_table(spark, folder))


def measurements(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Write the measurements table (load rows, TIMESTAMP time) and return it."""
    out_path = out_path or fresh_path(spark, "measurements")
    _measurements(readings_table(spark, folder)).write.mode("errorifexists").parquet(out_path)
    return spark.read.parquet(out_path)


MEASUREMENTS_SQL = """
SELECT id, to_timestamp(timestamp) AS timestamp, value, plug_id, household_id, house_id
FROM readings WHERE property = 1 AND value IS NOT NULL
"""


def plug_average(spark: SparkSession, folder: str, w: int = 60, scale=UNIT_SCALE) -> DataFrame:
    """Mean load per plug and slice of one width ``w`` minutes."""
    slices = avg.plug_slice_averages(loads_of(spark, folder), [w], scale).drop("n")
    return avg.as_average_table(slices)


PLUG_AVERAGE_SQL = f"""
WITH loads AS ({LOADS_SQL}),
p AS ({plug_averages_sql()})
SELECT window_size::INT AS window_size, to_timestamp(slice) AS timestamp,
       house_id, household_id, plug_id, average_load
FROM p WHERE window_size = 60
"""


def plug_average_all_windows(spark: SparkSession, folder: str, windows=WINDOWS,
                             scale=UNIT_SCALE) -> DataFrame:
    """Plug averages of all widths in one long table."""
    return avg.as_average_table(avg.slice_averages(loads_of(spark, folder), "plug", windows, scale))


PLUG_AVERAGE_ALL_WINDOWS_SQL = f"""
WITH loads AS ({LOADS_SQL}),
p AS ({plug_averages_sql()})
SELECT window_size::INT AS window_size, to_timestamp(slice) AS timestamp,
       house_id, household_id, plug_id, average_load
FROM p
"""


def house_average_all_windows(spark: SparkSession, folder: str, windows=WINDOWS,
                              scale=UNIT_SCALE) -> DataFrame:
    """House values (sum of plug averages) of all widths."""
    return avg.as_average_table(avg.slice_averages(loads_of(spark, folder), "house", windows, scale))


HOUSE_AVERAGE_ALL_WINDOWS_SQL = f"""
WITH loads AS ({LOADS_SQL}),
plug_avg AS ({plug_averages_sql()}),
h AS ({house_sums_sql()})
SELECT window_size::INT AS window_size, to_timestamp(slice) AS timestamp, house_id, average_load
FROM h
"""


def train_test_averages(spark: SparkSession, folder: str, train_end: int = TRAIN_END,
                        windows=WINDOWS, scale=UNIT_SCALE) -> DataFrame:
    """Plug averages of training rows and of test rows, each split averaged alone."""
    loads = avg.with_split(loads_of(spark, folder), train_end)
    slices = avg.slice_averages(loads, "plug", windows, scale, by=("split",))
    return avg.as_average_table(slices, by=("split",))


TRAIN_TEST_AVERAGES_SQL = f"""
WITH loads AS (
  SELECT *, CASE WHEN timestamp < 1378245601 THEN 'train' ELSE 'test' END AS split
  FROM readings WHERE property = 1 AND value IS NOT NULL),
p AS ({plug_averages_sql(by="l.split")})
SELECT split, window_size::INT AS window_size, to_timestamp(slice) AS timestamp,
       house_id, household_id, plug_id, average_load
FROM p
"""


def latest_slice(spark: SparkSession, folder: str, train_end: int = TRAIN_END,
                 windows=WINDOWS) -> DataFrame:
    """Latest test-period slice start per width: the horizon of expected forecasts."""
    test = loads_of(spark, folder).filter(F.col("timestamp") >= F.lit(int(train_end)))
    return avg.latest_slice(test, windows).select(
        F.col("window_size").cast("int").alias("window_size"),
        to_timestamp("max_slice").alias("max_timestamp"))


LATEST_SLICE_SQL = f"""
WITH loads AS (SELECT * FROM readings WHERE property = 1 AND value IS NOT NULL
               AND timestamp >= 1378245601)
SELECT s.window_size::INT AS window_size,
       to_timestamp(max(l.timestamp - (((l.timestamp % (s.window_size * 60)) + s.window_size * 60)
                                       % (s.window_size * 60)))) AS max_timestamp
FROM loads l CROSS JOIN ({WINDOW_SIZES_SQL}) s
GROUP BY s.window_size
"""


def slice_columns(spark: SparkSession, folder: str, w: int = 60) -> DataFrame:
    """Slice start, forecast target, second of day and slices per day of each load reading."""
    check_windows([w])
    return _slice_columns(loads_of(spark, folder), w)


SLICE_COLUMNS_SQL = """
SELECT id, timestamp,
       timestamp - (((timestamp % 3600) + 3600) % 3600) AS slice_start,
       timestamp - (((timestamp % 3600) + 3600) % 3600) + 7200 AS target,
       (((timestamp - (((timestamp % 3600) + 3600) % 3600)) % 86400) + 86400) % 86400 AS second_of_day,
       24 AS slices_per_day
FROM readings WHERE property = 1 AND value IS NOT NULL
"""


def closed_slices(spark: SparkSession, folder: str, windows=WINDOWS) -> DataFrame:
    """Every slice a stream of these load readings has closed, gaps included."""
    return avg.closed_slices(loads_of(spark, folder), windows).select(
        F.col("window_size").cast("int").alias("window_size"),
        to_timestamp("slice").alias("timestamp"))


CLOSED_SLICES_SQL = f"""
WITH b AS (SELECT min(timestamp) AS lo, max(timestamp) AS hi
           FROM readings WHERE property = 1 AND value IS NOT NULL),
s AS ({WINDOW_SIZES_SQL}),
r AS (
  SELECT s.window_size, s.window_size * 60 AS w,
         b.lo - (((b.lo % (s.window_size * 60)) + s.window_size * 60) % (s.window_size * 60)) AS first,
         b.hi - (((b.hi % (s.window_size * 60)) + s.window_size * 60) % (s.window_size * 60))
           - s.window_size * 60 AS last
  FROM b CROSS JOIN s WHERE b.lo IS NOT NULL)
SELECT window_size::INT AS window_size, to_timestamp(t) AS timestamp
FROM r, LATERAL (SELECT unnest(range(r.first, r.last + 1, r.w)) AS t)
"""
