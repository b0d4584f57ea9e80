"""Jobs over the stored average tables: merges, history lookup, serving and backfill."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattflow.config import (DATASET_START, HOUSE_KEY, PLUG_KEY, SECONDS_PER_DAY, TRAIN_END,
                             UNIT_SCALE, WINDOWS, key_columns)
from wattflow.operators import averages as avg
from wattflow.operators import forecasts as fc
from wattflow.plans.averages import loads_of
from wattflow.plans.forecasts import (_level_sql, exact_median_sql, expected_forecast_sql, online_forecast,
                                      online_forecast_sql)
from wattflow.plans.sql_common import house_sums_sql, plug_averages_sql
from wattflow.session import checkpointed, dealt, fresh_path
from wattflow.schemas import HOUSE_AVERAGE, HOUSE_FORECAST, PLUG_AVERAGE, PLUG_FORECAST
from wattflow.sources.stores import insert_if_absent, read_store
from wattflow.sources.tables import read_table

STORED = {"plug": "stored_plug_averages", "house": "stored_house_averages"}


AVERAGES = {"plug": PLUG_AVERAGE, "house": HOUSE_AVERAGE}
FORECASTS = {"plug": PLUG_FORECAST, "house": HOUSE_FORECAST}


def stored_averages(spark: SparkSession, folder: str, level: str) -> DataFrame:
    return read_table(spark, folder, STORED[level])


def _average_key(level: str) -> list[str]:
    return ["window_size", "timestamp", *key_columns(level)]


def seed_store(stored: DataFrame, path: str, level: str) -> None:
    """Start a store at ``path`` from an existing average table."""
    insert_if_absent(stored, path, _average_key(level), "average_load")


def merge_averages(spark: SparkSession, folder: str, level: str, store_path: str | None = None,
                   windows=WINDOWS, scale=UNIT_SCALE) -> DataFrame:
    """Insert newly computed averages into a copy of the stored table, first write wins.

    The store starts from the stored table; new averages whose key is already
    stored are left out.  A rerun of the merge adds nothing.
    """
    store_path = store_path or fresh_path(spark, f"{level}-average-store")
    seed_store(stored_averages(spark, folder, level), store_path, level)
    new = avg.as_average_table(avg.slice_averages(loads_of(spark, folder), level, windows, scale))
    insert_if_absent(new, store_path, _average_key(level), "average_load", unique_keys=True)
    return read_store(spark, store_path, AVERAGES[level])


def merge_plug_averages(spark: SparkSession, folder: str, **kw) -> DataFrame:
    """New plug averages merged into the stored plug averages; stored rows win."""
    return merge_averages(spark, folder, "plug", **kw)


def merge_house_averages(spark: SparkSession, folder: str, **kw) -> DataFrame:
    """New house values merged into the stored house averages; stored rows win."""
    return merge_averages(spark, folder, "house", **kw)


def plug_forecast_merge(spark: SparkSession, folder: str, store_path: str | None = None,
                        dataset_start: int = DATASET_START, windows=WINDOWS, scale=UNIT_SCALE) -> DataFrame:
    """New online plug forecasts merged into the stored plug forecasts; stored rows win."""
    store_path = store_path or fresh_path(spark, "plug-forecast-store")
    insert_if_absent(read_table(spark, folder, "stored_plug_forecasts"), store_path, _average_key("plug"), "forecast_load")
    new = online_forecast(spark, folder, "plug", dataset_start, windows, scale)
    insert_if_absent(new, store_path, _average_key("plug"), "forecast_load", unique_keys=True)
    return read_store(spark, store_path, PLUG_FORECAST)


def history_slice_lookup(spark: SparkSession, folder: str, w: int = 60,
                         t: int = 1378245600, days: int = 4) -> DataFrame:
    """Stored plug averages of width ``w`` at ``t - k * 86400`` for ``k = 0..days``.

    Both predicates reach the Parquet scan (pushed filters), so only row
    groups whose statistics can hold the asked slices are read.
    """
    times = [int(t) - k * SECONDS_PER_DAY for k in range(int(days) + 1)]
    stored = stored_averages(spark, folder, "plug")
    return stored.filter((F.col("window_size") == F.lit(int(w)))
                         & F.col("timestamp").isin([F.timestamp_seconds(F.lit(x)) for x in times]))


def plug_series(spark: SparkSession, folder: str, w: int = 60, house_id: int = 0,
                household_id: int = 0, plug_id: int = 0) -> DataFrame:
    """Time-ordered stored average series of one plug at width ``w``."""
    stored = stored_averages(spark, folder, "plug")
    return (stored.filter((F.col("window_size") == int(w)) & (F.col("house_id") == int(house_id))
                          & (F.col("household_id") == int(household_id))
                          & (F.col("plug_id") == int(plug_id)))
            .select("timestamp", F.col("average_load").alias("value")).orderBy("timestamp"))


def house_series(spark: SparkSession, folder: str, w: int = 60, house_id: int = 0) -> DataFrame:
    """Time-ordered stored average series of one house at width ``w``."""
    stored = stored_averages(spark, folder, "house")
    return (stored.filter((F.col("window_size") == int(w)) & (F.col("house_id") == int(house_id)))
            .select("timestamp", F.col("average_load").alias("value")).orderBy("timestamp"))


def distinct_window_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Widths present in the stored plug averages (first drill-down menu)."""
    return stored_averages(spark, folder, "plug").select("window_size").distinct().orderBy("window_size")


def distinct_houses(spark: SparkSession, folder: str, w: int = 60) -> DataFrame:
    """Houses with stored plug averages at width ``w``."""
    return (stored_averages(spark, folder, "plug").filter(F.col("window_size") == int(w))
            .select("house_id").distinct().orderBy("house_id"))


def distinct_households(spark: SparkSession, folder: str, w: int = 60, house_id: int = 0) -> DataFrame:
    """Households of a house with stored plug averages at width ``w``."""
    return (stored_averages(spark, folder, "plug")
            .filter((F.col("window_size") == int(w)) & (F.col("house_id") == int(house_id)))
            .select("household_id").distinct().orderBy("household_id"))


def distinct_plugs(spark: SparkSession, folder: str, w: int = 60, house_id: int = 0,
                   household_id: int = 0) -> DataFrame:
    """Plugs of a household with stored plug averages at width ``w``."""
    return (stored_averages(spark, folder, "plug")
            .filter((F.col("window_size") == int(w)) & (F.col("house_id") == int(house_id))
                    & (F.col("household_id") == int(household_id)))
            .select("plug_id").distinct().orderBy("plug_id"))


def overlay(spark: SparkSession, folder: str, level: str, train_end: int = TRAIN_END,
            windows=WINDOWS, scale=UNIT_SCALE) -> DataFrame:
    """Stored live averages aligned with expected test-period averages (full outer).

    Both sides are unique per key, so the alignment is one shuffle join on
    the key; ``difference`` is null where either side is missing.
    """
    key = ["window_size", "timestamp", *key_columns(level)]
    test_loads = loads_of(spark, folder).filter(F.col("timestamp") >= F.lit(int(train_end)))
    expected = avg.as_average_table(avg.slice_averages(test_loads, level, windows, scale))
    live = stored_averages(spark, folder, level).select(
        F.col("window_size").cast("int").alias("window_size"), "timestamp", *key_columns(level),
        F.col("average_load").alias("live_load"))
    joined = live.join(expected.withColumnRenamed("average_load", "expected_load"), key, "full")
    return joined.select(*key, "live_load", "expected_load",
                         (F.col("live_load") - F.col("expected_load")).alias("difference"))


def plug_overlay(spark: SparkSession, folder: str, **kw) -> DataFrame:
    """Live vs expected plug averages on width, time and plug."""
    return overlay(spark, folder, "plug", **kw)


def house_overlay(spark: SparkSession, folder: str, **kw) -> DataFrame:
    """Live vs expected house values on width, time and house."""
    return overlay(spark, folder, "house", **kw)


def forecast_from_stored_history(spark: SparkSession, folder: str, level: str = "plug",
                                 store_path: str | None = None,
                                 forecast_path: str | None = None,
                                 dataset_start: int = DATASET_START,
                                 windows=WINDOWS, scale=UNIT_SCALE) -> DataFrame:
    """Store new averages (stored rows win), then forecast them online from the store.

    The history is the store after the insert, so a stored value wins over a
    new one for the same key.  Forecasts go to a forecast table, insert-if-absent.
    """
    key = key_columns(level)
    store_path = store_path or fresh_path(spark, f"{level}-average-store")
    forecast_path = forecast_path or fresh_path(spark, f"{level}-forecast-store")
    seed_store(stored_averages(spark, folder, level), store_path, level)
    new_slices = avg.slice_averages(loads_of(spark, folder), level, windows, scale)
    if level == "house":
        # House slices are few next to the minutes of all plugs, so keeping them in a table
        # costs less than summing the readings once for the store and again for the forecasts.
        new_path = fresh_path(spark, "new-house-slices")
        new_slices.write.parquet(new_path)
        new_slices = spark.read.schema(new_slices.schema).parquet(new_path)
    insert_if_absent(avg.as_average_table(new_slices), store_path, _average_key(level),
                     "average_load", unique_keys=True)
    # Dealt as the new slices are, so that these need not be shuffled again to meet it.
    history = dealt(avg.from_average_table(read_store(spark, store_path, AVERAGES[level])), *key)
    out = avg.as_average_table(fc.online_forecast(new_slices, key, dataset_start, history=history),
                               value="forecast_load")
    insert_if_absent(out, forecast_path, _average_key(level), "forecast_load", unique_keys=True)
    return read_store(spark, forecast_path, FORECASTS[level])


def house_forecast_from_stored_history(spark: SparkSession, folder: str, **kw) -> DataFrame:
    """Online forecasts of new house slices, with the stored house values as history."""
    return forecast_from_stored_history(spark, folder, level="house", **kw)


BACKFILL_TABLES = ("plug_average", "house_average", "plug_average_expected",
                   "house_average_expected", "plug_forecast_expected", "house_forecast_expected")


def backfill_expected_tables(spark: SparkSession, folder: str, out_path: str | None = None,
                             train_end: int = TRAIN_END, windows=WINDOWS,
                             scale=UNIT_SCALE) -> DataFrame:
    """Raw readings to the six backfill tables, each written insert-if-absent.

    Training averages (``plug_average``, ``house_average``), test-period
    averages (``*_expected``) and expected forecasts at both levels.  The plug
    averages of both splits come from one aggregation that is checkpointed, so
    every table derives from the same materialised rows.  A second run adds
    nothing.  Returns all six tables in one long frame tagged ``out_table``.
    """
    out_path = out_path or fresh_path(spark, "backfill")
    loads = avg.with_split(loads_of(spark, folder), train_end)
    plugs = checkpointed(avg.plug_slice_averages(loads, windows, scale, by=("split",)).drop("n"))
    houses = checkpointed(avg.house_slice_sums(plugs, scale, by=("split",)))
    results = {}
    for level, table in (("plug", plugs), ("house", houses)):
        train = table.filter(F.col("split") == "train").drop("split")
        test = table.filter(F.col("split") == "test").drop("split")
        results[f"{level}_average"] = (avg.as_average_table(train), "average_load")
        results[f"{level}_average_expected"] = (avg.as_average_table(test), "average_load")
        forecast = fc.expected_forecast(table, key_columns(level), avg.latest_of_slices(test))
        results[f"{level}_forecast_expected"] = (avg.as_average_table(forecast, value="forecast_load"),
                                                 "forecast_load")
    frames = []
    for name in BACKFILL_TABLES:
        df, value = results[name]
        level = "plug" if name.startswith("plug") else "house"
        path = f"{out_path}/{name}"
        insert_if_absent(df, path, _average_key(level), value, unique_keys=True)
        stored = read_store(spark, path, (AVERAGES if value == "average_load" else FORECASTS)[level])
        sub = [F.col(c) if c in stored.columns else F.lit(None).cast("int").alias(c)
               for c in ("household_id", "plug_id")]
        frames.append(stored.select(F.lit(name).alias("out_table"), "window_size", "timestamp",
                                    "house_id", *sub, F.col(value).alias("value")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# --- DuckDB statements of the same results -------------------------------------------

def merge_averages_sql(level: str) -> str:
    keys = ", ".join(PLUG_KEY if level == "plug" else HOUSE_KEY)
    on = " AND ".join(f"s.{k} = n.{k}" for k in ("window_size", "timestamp",
                                                    *(PLUG_KEY if level == "plug" else HOUSE_KEY)))
    return f"""
WITH {_level_sql(level)},
n AS (SELECT window_size::INT AS window_size, to_timestamp(slice) AS timestamp, {keys}, average_load FROM lvl)
SELECT window_size, timestamp, {keys}, average_load FROM {STORED[level]}
UNION ALL
SELECT n.* FROM n WHERE NOT EXISTS (SELECT 1 FROM {STORED[level]} s WHERE {on})
"""


MERGE_PLUG_AVERAGES_SQL = merge_averages_sql("plug")
MERGE_HOUSE_AVERAGES_SQL = merge_averages_sql("house")

PLUG_FORECAST_MERGE_SQL = f"""
SELECT * FROM stored_plug_forecasts
UNION ALL
SELECT n.* FROM ({online_forecast_sql('plug')}) n
ANTI JOIN stored_plug_forecasts s USING (window_size, timestamp, house_id, household_id, plug_id)
"""

HISTORY_SLICE_LOOKUP_SQL = """
SELECT * FROM stored_plug_averages
WHERE window_size = 60
  AND epoch(timestamp)::BIGINT IN (1378245600, 1378159200, 1378072800, 1377986400, 1377900000)
"""

PLUG_SERIES_SQL = """
SELECT timestamp, average_load AS value FROM stored_plug_averages
WHERE window_size = 60 AND house_id = 0 AND household_id = 0 AND plug_id = 0 ORDER BY timestamp
"""
HOUSE_SERIES_SQL = """
SELECT timestamp, average_load AS value FROM stored_house_averages
WHERE window_size = 60 AND house_id = 0 ORDER BY timestamp
"""
DISTINCT_WINDOW_SIZES_SQL = "SELECT DISTINCT window_size FROM stored_plug_averages ORDER BY 1"
DISTINCT_HOUSES_SQL = ("SELECT DISTINCT house_id FROM stored_plug_averages WHERE window_size = 60 "
                       "ORDER BY 1")
DISTINCT_HOUSEHOLDS_SQL = ("SELECT DISTINCT household_id FROM stored_plug_averages "
                           "WHERE window_size = 60 AND house_id = 0 ORDER BY 1")
DISTINCT_PLUGS_SQL = ("SELECT DISTINCT plug_id FROM stored_plug_averages "
                      "WHERE window_size = 60 AND house_id = 0 AND household_id = 0 ORDER BY 1")


def overlay_sql(level: str) -> str:
    keys = list(PLUG_KEY if level == "plug" else HOUSE_KEY)
    sel = ", ".join(f"coalesce(l.{k}, e.{k}) AS {k}" for k in keys)
    on = " AND ".join(f"l.{k} = e.{k}" for k in ("window_size", "timestamp", *keys))
    return f"""
WITH {_level_sql(level, "timestamp >= 1378245601")},
e AS (SELECT window_size::INT AS window_size, to_timestamp(slice) AS timestamp, {', '.join(keys)},
             average_load FROM lvl),
l AS (SELECT * FROM {STORED[level]})
SELECT coalesce(l.window_size, e.window_size) AS window_size, coalesce(l.timestamp, e.timestamp) AS timestamp,
       {sel}, l.average_load AS live_load, e.average_load AS expected_load,
       l.average_load - e.average_load AS difference
FROM l FULL OUTER JOIN e ON {on}
"""


PLUG_OVERLAY_SQL = overlay_sql("plug")
HOUSE_OVERLAY_SQL = overlay_sql("house")

FORECAST_FROM_STORED_HISTORY_SQL = f"""
WITH {_level_sql('plug')},
n AS (SELECT window_size, slice, house_id, household_id, plug_id, average_load FROM lvl),
s AS (SELECT window_size, epoch(timestamp)::BIGINT AS slice, house_id, household_id, plug_id, average_load
      FROM stored_plug_averages),
h AS (SELECT * FROM s UNION ALL
      SELECT n.* FROM n WHERE NOT EXISTS (
        SELECT 1 FROM s WHERE s.window_size = n.window_size AND s.slice = n.slice
          AND s.house_id = n.house_id AND s.household_id = n.household_id AND s.plug_id = n.plug_id)),
pairs AS (
  SELECT p.window_size, p.slice, p.house_id, p.household_id, p.plug_id, p.average_load, h.average_load AS hv
  FROM n p JOIN h ON h.window_size = p.window_size AND h.house_id = p.house_id
   AND h.household_id = p.household_id AND h.plug_id = p.plug_id
   AND h.slice >= 1377986401 AND h.slice <= p.slice + 2 * p.window_size * 60 - 86400
   AND (p.slice + 2 * p.window_size * 60 - h.slice) % 86400 = 0
  WHERE p.slice >= 1377986401 + 86400),
blended AS (SELECT window_size, slice, house_id, household_id, plug_id,
                   (any_value(average_load) + {exact_median_sql('hv')}) / 2 AS forecast_load
            FROM pairs GROUP BY window_size, slice, house_id, household_id, plug_id),
warm AS (SELECT window_size, slice, house_id, household_id, plug_id, average_load AS forecast_load
         FROM n WHERE slice < 1377986401 + 86400),
u AS (SELECT * FROM blended UNION ALL SELECT * FROM warm)
SELECT window_size::INT AS window_size, to_timestamp(slice + 2 * window_size * 60) AS timestamp,
       house_id, household_id, plug_id, forecast_load FROM u
"""


def backfill_expected_tables_sql() -> str:
    """The six backfill tables as one long table, from the per-level statements."""
    parts = []
    for level in ("plug", "house"):
        ids = ("household_id, plug_id" if level == "plug"
               else "NULL::INT AS household_id, NULL::INT AS plug_id")
        parts.append(f"""
SELECT CASE WHEN split = 'train' THEN '{level}_average' ELSE '{level}_average_expected' END
         AS out_table,
       window_size::INT AS window_size, to_timestamp(slice) AS timestamp, house_id, {ids},
       average_load AS value
FROM (WITH {_level_sql(level, by="split")} SELECT * FROM lvl)""")
        parts.append(f"""
SELECT '{level}_forecast_expected' AS out_table, window_size, timestamp, house_id, {ids},
       forecast_load AS value
FROM ({expected_forecast_sql(level)})""")
    return "\nUNION ALL\n".join(parts)


BACKFILL_EXPECTED_TABLES_SQL = backfill_expected_tables_sql()
