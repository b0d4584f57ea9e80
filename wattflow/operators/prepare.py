"""Dataset preparation: bounds, day extension, day shift and noisy history days.

These build a replayable multi-day data set out of one recorded stretch of
readings.  Copies get fresh consecutive ids after the largest existing id,
assigned by ``operators.ids.number_rows`` in an explicit order; noise is a
hash of ``(seed, new id)``, so it is reproducible without a sequential
random generator and independent per copy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattflow.config import DAY_END, LOAD_PROPERTY, NOISE_AMPLITUDE, NOISE_SEED, SECONDS_PER_DAY
from wattflow.operators.ids import number_rows
from wattflow.schemas import READING_COLUMNS

# Order that makes copy ids deterministic up to fully identical rows.
_ROW_ORDER = ("timestamp", "id", "value", "property", "house_id", "household_id", "plug_id")


def dataset_bounds(readings: DataFrame) -> DataFrame:
    """One row ``(max_id, min_timestamp, max_timestamp, duration)`` over all rows.

    ``max_id`` is at least 0; ``duration = max - min + 1`` seconds.  Evaluating
    it on an empty table raises an error instead of returning a row.
    """
    agg = readings.agg(F.count(F.lit(1)).alias("_n"), F.max("id").alias("_max_id"),
                       F.min("timestamp").alias("min_timestamp"),
                       F.max("timestamp").alias("max_timestamp"))
    guard = F.when(F.col("_n") == 0, F.raise_error(F.lit("dataset bounds of an empty readings table")))
    return agg.select(
        F.coalesce(guard.cast("bigint"), F.greatest(F.col("_max_id"), F.lit(0).cast("bigint")))
        .alias("max_id"),
        "min_timestamp", "max_timestamp",
        (F.col("max_timestamp") - F.col("min_timestamp") + F.lit(1)).alias("duration"))


def _bounds_row(readings: DataFrame):
    return dataset_bounds(readings).first()


def on_one_day(readings: DataFrame, day_end: int = DAY_END) -> DataFrame:
    """Every reading at its own time of day on the day that ends at ``day_end``."""
    before_end = F.pmod(F.lit(int(day_end)) - F.col("timestamp"), F.lit(SECONDS_PER_DAY))
    return readings.withColumn("timestamp", F.lit(int(day_end)) - before_end)


def extend_to_day_end(readings: DataFrame, day_end: int = DAY_END) -> DataFrame:
    """The readings plus one copy shifted by the data set's duration, kept up to ``day_end``.

    Copies take every property and keep null values; their ids continue from
    the largest id in ``(timestamp, id)`` order of the source rows.  Only one
    copy is made, whatever ``day_end``.  ``is_copy`` marks the copies.
    """
    bounds = _bounds_row(readings)
    copies = (readings.withColumn("timestamp", F.col("timestamp") + F.lit(int(bounds["duration"])))
              .filter(F.col("timestamp") <= F.lit(int(day_end))))
    copies = number_rows(copies, list(_ROW_ORDER), int(bounds["max_id"]) + 1, name="_new_id")
    copies = copies.withColumn("id", F.col("_new_id")).drop("_new_id")
    return (readings.select(*READING_COLUMNS, F.lit(False).alias("is_copy"))
            .unionByName(copies.select(*READING_COLUMNS, F.lit(True).alias("is_copy"))))


def round3(value) -> Column:
    """Round to three decimals, half away from zero on the decimal text."""
    v = F.col(value) if isinstance(value, str) else value
    return F.round(v, 3)


def shift_days(readings: DataFrame, days: int = 3) -> DataFrame:
    """Every row ``days * 86400`` seconds later, same ids, values rounded to three decimals."""
    return readings.select(
        "id", (F.col("timestamp") + F.lit(int(days) * SECONDS_PER_DAY)).alias("timestamp"),
        round3("value").alias("value"), "property", "plug_id", "household_id", "house_id")


def uniform_noise(seed: int, amplitude: float, ident) -> Column:
    """Uniform noise in ``[-amplitude, amplitude)`` from a hash of ``(seed, ident)``."""
    h = F.xxhash64(F.lit(int(seed)), F.col(ident) if isinstance(ident, str) else ident)
    unit = F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))
    return (unit * F.lit(2.0) - F.lit(1.0)) * F.lit(float(amplitude))


def synthesize_history(readings: DataFrame, days: int = 3, amplitude: float = NOISE_AMPLITUDE,
                       seed: int = NOISE_SEED, load_property: int = LOAD_PROPERTY) -> DataFrame:
    """Noisy history copies of the load rows, shifted by whole days.

    For ``d = days`` down to 1, every load row with a value is copied to
    ``timestamp + (d - 1) * 86400`` with value ``max(0, v + noise)`` rounded
    to three decimals.  Ids continue after the largest id of all readings:
    first every copy of ``d = days``, then ``days - 1``, ..., each by
    ``(timestamp, id)``.  Only the copies are returned.
    """
    max_id = int(_bounds_row(readings)["max_id"])
    source = readings.filter((F.col("property") == F.lit(load_property)) & F.col("value").isNotNull())
    copies = source.select("*", F.explode(F.sequence(F.lit(int(days)), F.lit(1), F.lit(-1))).alias("_d"))
    numbered = number_rows(copies, [F.col("_d").desc(), *_ROW_ORDER], max_id + 1, name="_new_id")
    noisy = F.greatest(F.lit(0.0), F.col("value") + uniform_noise(seed, amplitude, "_new_id"))
    return numbered.select(
        F.col("_new_id").alias("id"),
        (F.col("timestamp") + (F.col("_d") - F.lit(1)) * F.lit(SECONDS_PER_DAY)).alias("timestamp"),
        round3(noisy).alias("value"), "property", "plug_id", "household_id", "house_id")
