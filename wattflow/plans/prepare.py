"""Dataset preparation and export jobs over the ``readings`` and ``reading_lines`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattflow.config import DAY_END, NOISE_AMPLITUDE, NOISE_SEED
from wattflow.functions.messages import encode_readings as _encode_readings
from wattflow.operators import prepare as prep
from wattflow.operators.ids import number_rows
from wattflow.plans.ingest import merge_house_files
from wattflow.schemas import READING_COLUMNS
from wattflow.session import fresh_path
from wattflow.sources import reading_lines as rl
from wattflow.sources.tables import read_table


def _readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "readings")


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def dataset_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Largest id (at least 0), first and last time and duration of the readings."""
    return prep.dataset_bounds(_readings(spark, folder))


def extend_to_day_end(spark: SparkSession, folder: str, day_end: int = DAY_END,
                      out_path: str | None = None) -> DataFrame:
    """Write the readings extended by one shifted copy toward ``day_end``."""
    out = prep.extend_to_day_end(_readings(spark, folder), day_end)
    return _written(out, out_path or fresh_path(spark, "extended-readings"))


def shift_days(spark: SparkSession, folder: str, days: int = 3,
               out_path: str | None = None) -> DataFrame:
    """Write the readings moved ``days`` later with values rounded to three decimals."""
    out = prep.shift_days(_readings(spark, folder), days)
    return _written(out, out_path or fresh_path(spark, "shifted-readings"))


def synthesize_history(spark: SparkSession, folder: str, days: int = 3,
                       amplitude: float = NOISE_AMPLITUDE, seed: int = NOISE_SEED,
                       out_path: str | None = None) -> DataFrame:
    """Write noisy history days made from the load readings."""
    out = prep.synthesize_history(_readings(spark, folder), days, amplitude, seed)
    return _written(out, out_path or fresh_path(spark, "history-readings"))


def assign_ids(spark: SparkSession, folder: str, first_id: int | None = None) -> DataFrame:
    """Consecutive new ids for all readings in ``(timestamp, id)`` order."""
    readings = _readings(spark, folder)
    if first_id is None:
        first_id = readings.select((F.coalesce(F.max("id"), F.lit(0)) + 1).alias("first_id"))
    numbered = number_rows(readings.select("id", "timestamp"), ["timestamp", "id"], first_id)
    return numbered.select("new_id", "id", "timestamp")


def readings_csv_export(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Write the readings as headerless CSV lines (values to three decimals); return ``(id, line)``."""
    out_path = out_path or fresh_path(spark, "readings-csv")
    rl.write_reading_csv(_readings(spark, folder), out_path)
    return rl.readings_csv_lines(_readings(spark, folder))


def encode_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings as wire JSON messages, ``value`` and ``property`` as strings."""
    return _encode_readings(_readings(spark, folder))


def prepare_test_dataset(spark: SparkSession, folder: str, out_path: str | None = None,
                         day_end: int = DAY_END, test_shift_days: int = 3, history_days: int = 3,
                         amplitude: float = NOISE_AMPLITUDE, seed: int = NOISE_SEED) -> DataFrame:
    """Four-day replay data set from per-house CSV lines.

    Merge the house files in time order, keep the well-formed readings, place
    them all on one day, extend them to its end, shift that day
    ``test_shift_days`` later as the test day, and synthesize ``history_days``
    noisy history days from it.  So the days follow each other without overlap,
    however many days the lines cover.
    Each stage is written under ``out_path`` (and read back), which also cuts
    the lineage between stages.  Returns the history and test days tagged
    with ``part``.
    """
    out_path = out_path or fresh_path(spark, "test-dataset")
    merged = merge_house_files(spark, folder, out_path=f"{out_path}/merge")
    parsed = rl.parse_lines(merged.select("file_name", "line_no", "line")).filter("ok")
    day = _written(prep.on_one_day(parsed.select(*READING_COLUMNS), day_end), f"{out_path}/day-raw")
    full_day = _written(prep.extend_to_day_end(day, day_end).drop("is_copy"), f"{out_path}/day")
    test = _written(prep.shift_days(full_day, test_shift_days), f"{out_path}/test")
    history = _written(prep.synthesize_history(full_day, history_days, amplitude, seed),
                       f"{out_path}/history")
    for part, df in (("history", history), ("test", test)):
        rl.write_reading_csv(df, f"{out_path}/csv/{part}")
    return (history.withColumn("part", F.lit("history"))
            .unionByName(test.withColumn("part", F.lit("test"))))


# --- DuckDB statements of the same results -------------------------------------------

DATASET_BOUNDS_SQL = """
SELECT greatest(max(id), 0)::BIGINT AS max_id, min(timestamp) AS min_timestamp,
       max(timestamp) AS max_timestamp, max(timestamp) - min(timestamp) + 1 AS duration
FROM readings
"""

ASSIGN_IDS_SQL = """
SELECT (SELECT coalesce(max(id), 0) + 1 FROM readings) + row_number() OVER (ORDER BY timestamp, id) - 1
         AS new_id, id, timestamp
FROM readings
"""

EXTEND_TO_DAY_END_SQL = """
WITH b AS (SELECT greatest(max(id), 0) AS max_id, max(timestamp) - min(timestamp) + 1 AS duration
           FROM readings),
c AS (SELECT r.*, r.timestamp + b.duration AS t2, b.max_id FROM readings r, b
      WHERE r.timestamp + b.duration <= 1378072799)
SELECT id, timestamp, value, property, plug_id, household_id, house_id, false AS is_copy FROM readings
UNION ALL
SELECT max_id + row_number() OVER (ORDER BY timestamp, id, value NULLS FIRST, property, house_id,
                                   household_id, plug_id),
       t2, value, property, plug_id, household_id, house_id, true FROM c
"""

SHIFT_DAYS_SQL = """
SELECT id, timestamp + 3 * 86400 AS timestamp, round(value, 3) AS value, property, plug_id,
       household_id, house_id
FROM readings
"""
