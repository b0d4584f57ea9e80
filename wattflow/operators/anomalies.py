"""Running baselines and the MAX / AVG / MIN anomaly checks.

Per ``(window_size, key)``, in slice order and with exact-zero averages
skipped entirely, every non-zero average ``v`` is compared with the minimum,
mean and maximum of all *earlier* non-zero averages (anomalous ones
included); the first one only seeds the baseline.  Nothing expires.

The three checks are independent and keep this exact form, so that ties on
the threshold behave the same everywhere::

    MAX: max != 0 and v - max >= max * pct / 100
    AVG: avg != 0 and v - avg >= avg * pct / 100      (upward only)
    MIN: min != 0 and min - v >= min * pct / 100

The running mean is a fixed-point sum divided by the count, so it does not
depend on row arrival order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattflow.config import HOUSE_KEY, PLUG_KEY, THRESHOLD_PERCENT, UNIT_SCALE
from wattflow.functions.units import joined_parts, unit_parts, units_mean, units_sum
from wattflow.schemas import ALERT_COLUMNS, HOUSE_ALERT_TYPE, PLUG_ALERT_TYPE

ALL_CHECKS = ("MAX", "AVG", "MIN")


def running_stats(averages: DataFrame, key: Sequence[str], scale=UNIT_SCALE) -> DataFrame:
    """Non-zero averages with the baseline of the earlier non-zero ones.

    Adds ``base_min``, ``base_avg``, ``base_max`` (null for the first) and
    ``base_count``.  One window partition per ``(window_size, key)``; it holds
    one row per slice, which the slice aggregation has already bounded.
    """
    earlier = (Window.partitionBy("window_size", *key).orderBy("slice")
               .rowsBetween(Window.unboundedPreceding, -1))
    nonzero = averages.filter(F.col("average_load") != F.lit(0.0))
    stats = (nonzero
             .withColumn("base_min", F.min("average_load").over(earlier))
             .withColumn("base_max", F.max("average_load").over(earlier))
             .withColumn("_units", units_sum("average_load", scale, over=earlier))
             .withColumn("base_count", F.count(F.lit(1)).over(earlier)))
    return (stats
            .withColumn("base_avg", units_mean("_units", "base_count", scale))
            .drop("_units"))


BASELINE = ("base_min", "base_max", "high", "low", "base_count")


def baseline_rows(averages: DataFrame, key: Sequence[str], scale=UNIT_SCALE) -> DataFrame:
    """Each non-zero average as a baseline of one value, in its slice."""
    value = F.col("average_load")
    high, low = unit_parts(value, scale)
    return averages.filter(value != F.lit(0.0)).select(
        "window_size", *key, "slice", "average_load", value.alias("base_min"), value.alias("base_max"),
        high.alias("high"), low.alias("low"), F.lit(1).cast("bigint").alias("base_count"))


def merged_baselines(baselines: DataFrame, key: Sequence[str]) -> DataFrame:
    """One baseline ``(window_size, *key, *BASELINE)`` for each key, from any number of partial ones."""
    return baselines.groupBy("window_size", *key).agg(
        F.min("base_min").alias("base_min"), F.max("base_max").alias("base_max"),
        *[F.sum(c).alias(c) for c in BASELINE[2:]])


def continued_stats(averages: DataFrame, baselines: DataFrame, key: Sequence[str], scale=UNIT_SCALE) -> DataFrame:
    """As ``running_stats``, for averages that follow those summed up in ``baselines``.

    A key's stored baseline is the first row of its window, so only the new averages are read.
    """
    earlier = (Window.partitionBy("window_size", *key).orderBy(F.col("slice").asc_nulls_first())
               .rowsBetween(Window.unboundedPreceding, -1))
    rows = baselines.unionByName(baseline_rows(averages, key, scale), allowMissingColumns=True)
    high, low = (F.sum(c).over(earlier) for c in ("high", "low"))
    stats = rows.select(
        "window_size", *key, "slice", "average_load", F.min("base_min").over(earlier).alias("base_min"),
        F.max("base_max").over(earlier).alias("base_max"), joined_parts(high, low, scale).alias("_units"),
        F.sum("base_count").over(earlier).alias("base_count"))
    return (stats.filter(F.col("slice").isNotNull())
            .withColumn("base_avg", units_mean("_units", "base_count", scale)).drop("_units"))


def fired_checks(pct: int = THRESHOLD_PERCENT, checks: Sequence[str] = ALL_CHECKS) -> Column:
    """Array of the checks that fire on a row of ``running_stats``."""
    v, mx, av, mn = (F.col("average_load"), F.col("base_max"), F.col("base_avg"),
                     F.col("base_min"))
    p, hundred = F.lit(int(pct)), F.lit(100)
    rules = {
        "MAX": (mx != 0) & (v - mx >= mx * p / hundred),
        "AVG": (av != 0) & (v - av >= av * p / hundred),
        "MIN": (mn != 0) & (mn - v >= mn * p / hundred),
    }
    fired = [F.when(rules[c], F.lit(c)) for c in ALL_CHECKS if c in set(checks)]
    if not fired:
        raise ValueError("no anomaly check enabled")
    return F.array_compact(F.array(*fired))


def check_alerts(stats: DataFrame, pct: int = THRESHOLD_PERCENT,
                 checks: Sequence[str] = ALL_CHECKS) -> DataFrame:
    """One row per fired check, with ``anomaly_type`` added."""
    return stats.withColumn("anomaly_type", F.explode(fired_checks(pct, checks)))


def alerts(averages: DataFrame, level: str, pct: int = THRESHOLD_PERCENT,
           checks: Sequence[str] = ALL_CHECKS, scale=UNIT_SCALE) -> DataFrame:
    """Typed alerts of a slice table at ``level`` (``"plug"`` or ``"house"``)."""
    key = PLUG_KEY if level == "plug" else HOUSE_KEY
    fired = check_alerts(running_stats(averages, key, scale), pct, checks)
    return as_alerts(fired, level, pct)


def as_alerts(fired: DataFrame, level: str, pct: int = THRESHOLD_PERCENT) -> DataFrame:
    """Fired checks to the alert layout of ``schemas.ALERT_COLUMNS``."""
    plug = level == "plug"
    sub = (lambda c: F.col(c)) if plug else (lambda c: F.lit(None).cast("int"))
    return fired.select(
        F.lit(PLUG_ALERT_TYPE if plug else HOUSE_ALERT_TYPE).alias("type"),
        "anomaly_type",
        F.col("window_size").cast("int").alias("window_size"),
        F.col("slice").alias("timestamp"),
        "house_id",
        sub("household_id").alias("household_id"),
        sub("plug_id").alias("plug_id"),
        F.col("average_load").alias("value"),
        F.col("base_avg").alias("avg"),
        F.col("base_min").alias("min"),
        F.col("base_max").alias("max"),
        F.lit(int(pct)).alias("threshold_percent"),
    ).select(*ALERT_COLUMNS)
