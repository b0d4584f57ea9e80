"""Late readings: what they would have changed in averages that had already gone out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattflow.config import PLUG_KEY, UNIT_SCALE, WINDOWS, check_windows
from wattflow.functions.slices import slice_start, to_timestamp, window_seconds
from wattflow.functions.units import joined_parts, unit_parts, units_mean
from wattflow.plans.ingest import _msg_sql, decode_messages
from wattflow.plans.sql_common import WINDOW_SIZES_SQL
from wattflow.session import checkpointed

BLOCK = 100_000                 # message numbers per block of the running maximum


def with_newest_before(readings: DataFrame, block: int = BLOCK) -> DataFrame:
    """``readings`` with ``newest``, the largest timestamp of all rows of smaller ``seq`` (null: none).

    The running maximum is taken within blocks of message numbers, and over the blocks'
    maxima, so only one row a block passes through a single task.
    """
    blocks = readings.withColumn("_block", F.floor(F.col("seq") / F.lit(int(block))))
    earlier_blocks = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    tops = (blocks.groupBy("_block").agg(F.max("timestamp").alias("_top"))
            .select("_block", F.max("_top").over(earlier_blocks).alias("_before")))
    within = Window.partitionBy("_block").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    return (blocks.withColumn("_within", F.max("timestamp").over(within)).join(tops, "_block")
            .withColumn("newest", F.greatest("_within", "_before")).drop("_block", "_within", "_before"))


def late_reading_restatement(spark: SparkSession, folder: str, windows=WINDOWS, scale=UNIT_SCALE,
                             block: int = BLOCK) -> DataFrame:
    """Which live plug averages missed late readings, and what are they with all readings?

    A reading is late for a width when an earlier message had already closed its slice.
    Readings are summed by minute and by the widths they are late for, then rolled up.
    """
    windows = check_windows(windows)
    readings = with_newest_before(checkpointed(decode_messages(spark, folder)), block)
    late_for = F.array_compact(F.array(*[
        F.when(F.col("newest") >= slice_start("timestamp", F.lit(60 * w)) + 60 * w, F.lit(w)) for w in windows]))
    high, low = unit_parts("value", scale)
    minutes = (readings.groupBy(slice_start("timestamp", F.lit(60)).alias("minute"), *PLUG_KEY, late_for.alias("late_for"))
               .agg(F.sum(high).alias("high"), F.sum(low).alias("low"), F.count(F.lit(1)).alias("n")))
    rolled = (minutes.select("*", F.explode(F.array(*[F.lit(w) for w in windows])).alias("window_size"))
              .withColumn("slice", slice_start("minute", window_seconds()))
              .withColumn("late", F.expr("array_contains(late_for, window_size)")))
    in_time = [F.when(~F.col("late"), F.col(c)) for c in ("high", "low", "n")]
    slices = (rolled.groupBy("window_size", "slice", *PLUG_KEY)
              .agg(joined_parts(F.sum("high"), F.sum("low"), scale).alias("all_units"), F.sum("n").alias("all_n"),
                   joined_parts(F.sum(in_time[0]), F.sum(in_time[1]), scale).alias("live_units"),
                   F.sum(in_time[2]).alias("live_n"))
              .withColumn("late_readings", F.col("all_n") - F.coalesce("live_n", F.lit(0))).filter("late_readings > 0"))
    return slices.select(F.col("window_size").cast("int").alias("window_size"), to_timestamp("slice").alias("timestamp"),
                         *PLUG_KEY, units_mean("live_units", "live_n", scale).alias("live_load"),
                         units_mean("all_units", "all_n", scale).alias("restated_load"), "late_readings")


# --- DuckDB statement of the same result ---------------------------------------------

def _mean_sql(condition: str) -> str:
    return (f"CAST(sum(CAST(floor(value * CAST(1e9 AS DOUBLE) + 0.5) AS BIGINT)) FILTER ({condition}) AS BIGINT)::DOUBLE"
            f" / (nullif(count(*) FILTER ({condition}), 0)::DOUBLE * CAST(1e9 AS DOUBLE))")


LATE_READING_RESTATEMENT_SQL = f"""{_msg_sql()},
r AS (SELECT *, max(timestamp) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
      FROM s WHERE status = 'load'),
x AS (SELECT r.*, window_size, timestamp // (60 * window_size) * 60 * window_size AS slice FROM r, ({WINDOW_SIZES_SQL})),
y AS (SELECT *, coalesce(newest >= slice + 60 * window_size, false) AS late FROM x)
SELECT window_size::INT AS window_size, to_timestamp(slice) AS timestamp, house_id, household_id, plug_id,
       {_mean_sql('NOT late')} AS live_load, {_mean_sql('true')} AS restated_load,
       count(*) FILTER (late) AS late_readings
FROM y GROUP BY window_size, slice, house_id, household_id, plug_id HAVING count(*) FILTER (late) > 0
"""
