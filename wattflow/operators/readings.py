"""Load filter and measurements."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattflow.config import LOAD_PROPERTY


def load_readings(readings: DataFrame, load_property: int = LOAD_PROPERTY) -> DataFrame:
    """Keep load readings (``property = 1``) that carry a value.

    Work readings and readings without a value take no part in any load
    statistic.  Repeated rows are kept: every copy counts.
    """
    return readings.filter((F.col("property") == F.lit(load_property))
                           & F.col("value").isNotNull())


def measurements(readings: DataFrame, load_property: int = LOAD_PROPERTY) -> DataFrame:
    """Load readings without ``property``, with ``timestamp`` as a UTC TIMESTAMP."""
    return load_readings(readings, load_property).select(
        "id",
        F.timestamp_seconds("timestamp").alias("timestamp"),
        "value", "plug_id", "household_id", "house_id",
    )
