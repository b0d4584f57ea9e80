"""What plugs and households do: their energy use, high loads, and the times when a plug is silent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattflow.config import PLUG_KEY, SECONDS_PER_DAY, UNIT_SCALE
from wattflow.functions.slices import slice_start
from wattflow.functions.units import units_sum, units_value
from wattflow.operators import averages as avg
from wattflow.operators import high_loads
from wattflow.plans.averages import loads_of
from wattflow.plans.sql_common import LOADS_SQL, exact_median_sql
from wattflow.sources.tables import read_table

WORK_PROPERTY = 0
HOUSEHOLD = ("house_id", "household_id")


def metered_energy(readings: DataFrame) -> DataFrame:
    """Energy ``(day, *plug, kwh)`` by the meter of each plug, whose readings add up all it ever used.

    A day's energy is the rise of the highest reading so far; on a plug's first day it counts
    from the lowest reading.  One row per plug and day enters the window, however many readings.
    """
    meter = readings.filter((F.col("property") == WORK_PROPERTY) & F.col("value").isNotNull())
    days = (meter.groupBy(*PLUG_KEY, F.floor(F.col("timestamp") / SECONDS_PER_DAY).alias("day"))
            .agg(F.min("value").alias("low"), F.max("value").alias("high")))
    so_far = Window.partitionBy(*PLUG_KEY).orderBy("day")
    before = F.max("high").over(so_far.rowsBetween(Window.unboundedPreceding, -1))
    level = F.max("high").over(so_far.rowsBetween(Window.unboundedPreceding, 0))
    return days.select("day", *PLUG_KEY, (level - F.coalesce(before, "low")).alias("kwh"))


def load_energy(loads: DataFrame, scale=UNIT_SCALE) -> DataFrame:
    """Energy ``(day, *plug, kwh)`` by the mean load of each hour; an hour without readings adds nothing."""
    hours = avg.plug_slice_averages(loads, (60,), scale)
    return hours.select(F.floor(F.col("slice") / SECONDS_PER_DAY).alias("day"), *PLUG_KEY,
                        (F.col("average_load") / 1000).alias("kwh"))


def household_energy(spark: SparkSession, folder: str, scale=UNIT_SCALE) -> DataFrame:
    """How much energy did each household use each day, by its meters and by its loads?"""
    none = F.lit(None).cast("double")
    metered = metered_energy(read_table(spark, folder, "readings")).select(
        "day", *HOUSEHOLD, F.col("kwh").alias("metered"), none.alias("load"))
    loads = load_energy(loads_of(spark, folder), scale).select("day", *HOUSEHOLD, none.alias("metered"), F.col("kwh").alias("load"))
    both = metered.unionByName(loads).groupBy("day", *HOUSEHOLD).agg(
        *[units_value(units_sum(c, scale), scale).alias(f"{name}_kwh") for c, name in (("metered", "metered"), ("load", "load"))])
    return both.withColumn("day", F.date_from_unix_date(F.col("day").cast("int")))


def plug_outages(spark: SparkSession, folder: str, min_silence: int = 3600) -> DataFrame:
    """When did a plug send nothing for more than ``min_silence`` seconds?

    Readings less than that apart cannot enclose an outage, so each stretch of that length
    is first reduced to its first and last reading.  A busy plug thus adds a row per stretch.
    """
    readings = read_table(spark, folder, "readings").select("timestamp", *PLUG_KEY)
    stretch = slice_start("timestamp", max(int(min_silence), 1))
    seen = readings.groupBy(*PLUG_KEY, stretch.alias("stretch")).agg(
        F.min("timestamp").alias("first"), F.max("timestamp").alias("silent_from"))
    latest = readings.agg(F.max("timestamp")).first()[0]
    until = F.lead("first").over(Window.partitionBy(*PLUG_KEY).orderBy("stretch"))
    silent = seen.withColumn("silent_until", until).withColumn(
        "silent_seconds", F.coalesce("silent_until", F.lit(latest).cast("bigint")) - F.col("silent_from"))
    return silent.filter(F.col("silent_seconds") > int(min_silence)).select(
        *PLUG_KEY, F.timestamp_seconds("silent_from").alias("silent_from"),
        F.timestamp_seconds("silent_until").alias("silent_until"), "silent_seconds")


def high_load_plug_share(spark: SparkSession, folder: str, windows: tuple[int, ...] = (1, 24)) -> DataFrame:
    """What share of each house's plugs drew more than usual over the last hour and the last day?

    A plug counts as high if its median load in the window lies above the median of all readings.
    """
    loads = loads_of(spark, folder).select("timestamp", "value", *PLUG_KEY)
    latest = loads.agg(F.max("timestamp")).first()[0] or 0
    medians = high_loads.overall_medians(loads, windows, latest - latest % high_loads.HOUR)
    houses = high_loads.high_plugs(loads, medians, windows).groupBy(
        *high_loads.WINDOW, "house_id", "overall_median").agg(F.count(F.lit(1)).alias("plugs"), F.count_if("is_high").alias("high_plugs"))
    return houses.select("window_hours", F.timestamp_seconds("window_end").alias("window_end"), "house_id", "plugs", "high_plugs",
                         (100 * F.col("high_plugs") / F.col("plugs")).alias("high_percent"), "overall_median")


# --- DuckDB statements of the same results -------------------------------------------

_UNITS = "sum(floor({0} * CAST(1e9 AS DOUBLE) + 0.5)::BIGINT)::BIGINT::DOUBLE / CAST(1e9 AS DOUBLE)"

HOUSEHOLD_ENERGY_SQL = f"""
WITH meter AS (
  SELECT house_id, household_id, plug_id, floor(timestamp / 86400)::INT AS day, value
  FROM readings WHERE property = 0 AND value IS NOT NULL),
days AS (SELECT DISTINCT house_id, household_id, plug_id, day FROM meter),
metered AS (
  SELECT d.day, d.house_id, d.household_id,
         max(m.value) - coalesce(max(m.value) FILTER (m.day < d.day), min(m.value)) AS kwh
  FROM days d JOIN meter m ON m.house_id = d.house_id AND m.household_id = d.household_id
                          AND m.plug_id = d.plug_id AND m.day <= d.day
  GROUP BY d.day, d.house_id, d.household_id, d.plug_id),
hours AS (
  SELECT floor(timestamp / 86400)::INT AS day, house_id, household_id,
         {_UNITS.format('value')} / count(*) / 1000 AS kwh
  FROM ({LOADS_SQL}) GROUP BY house_id, household_id, plug_id, floor(timestamp / 3600), day),
sums AS (
  SELECT day, house_id, household_id, {_UNITS.format('kwh')} AS metered_kwh, NULL AS load_kwh FROM metered GROUP BY ALL
  UNION ALL
  SELECT day, house_id, household_id, NULL, {_UNITS.format('kwh')} FROM hours GROUP BY ALL)
SELECT DATE '1970-01-01' + day AS day, house_id, household_id, max(metered_kwh) AS metered_kwh, max(load_kwh) AS load_kwh
FROM sums GROUP BY ALL
"""

PLUG_OUTAGES_SQL = """
WITH signs AS (SELECT DISTINCT house_id, household_id, plug_id, timestamp AS t FROM readings),
pairs AS (SELECT *, lead(t) OVER (PARTITION BY house_id, household_id, plug_id ORDER BY t) AS u FROM signs)
SELECT house_id, household_id, plug_id, to_timestamp(t) AS silent_from, to_timestamp(u) AS silent_until,
       coalesce(u, (SELECT max(timestamp) FROM readings)) - t AS silent_seconds
FROM pairs WHERE silent_seconds > 3600
"""

HIGH_LOAD_PLUG_SHARE_SQL = f"""
WITH loads AS ({LOADS_SQL}),
ends AS (
  SELECT h AS window_hours, unnest(range((SELECT min(timestamp) // 3600 + 1 FROM loads), (SELECT max(timestamp) // 3600 + 2 FROM loads))) * 3600 AS t
  FROM (SELECT unnest([1, 24]) AS h)),
held AS (SELECT * FROM ends JOIN loads ON timestamp >= t - window_hours * 3600 AND timestamp < t),
overall AS (SELECT window_hours, t, {exact_median_sql('value')} AS overall_median FROM held GROUP BY ALL),
plugs AS (SELECT window_hours, t, house_id, household_id, plug_id, {exact_median_sql('value')} AS own FROM held GROUP BY ALL)
SELECT window_hours, to_timestamp(t) AS window_end, house_id, count(*) AS plugs, count(*) FILTER (own > overall_median) AS high_plugs,
       100 * count(*) FILTER (own > overall_median) / count(*) AS high_percent, overall_median
FROM plugs JOIN overall USING (window_hours, t) GROUP BY ALL
"""
