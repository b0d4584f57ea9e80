"""Stored average and forecast tables with insert-if-absent writes.

A store is a Parquet folder partitioned by ``window_size`` and ``day`` (UTC
date of the slice), with the columns of the stored layout plus ``day``.  Its
key is every column except the value.  ``insert_if_absent`` appends only rows
whose key is not stored yet, so the first write of a key wins and a retried or
repeated write adds nothing.  Only the partitions a batch touches are read for
the anti-join, so a micro-batch of recent slices does not scan the history.

There are no transactions: each store must have a single writer at a time.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattflow.config import SECONDS_PER_DAY

PARTITIONS = ("window_size", "day")


def day_of(ts_col: str = "timestamp"):
    """UTC date of a TIMESTAMP column, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(ts_col)) / F.lit(SECONDS_PER_DAY))
                                 .cast("int"))


def file_system(spark: SparkSession, path: str) -> tuple:
    """The file system that holds ``path``, and the path as it names it."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def has_data(spark: SparkSession, path: str) -> bool:
    """Whether a folder holds any Parquet file; an empty first write leaves one without."""
    system, folder = file_system(spark, path)
    if not system.exists(folder):
        return False
    files = system.listFiles(folder, True)
    while files.hasNext():
        if files.next().getPath().getName().endswith(".parquet"):
            return True
    return False


def read_store(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The stored rows in the columns of ``schema``; none when nothing was stored yet."""
    if not has_data(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def insert_if_absent(new: DataFrame, path: str, key: Sequence[str], value: str,
                     unique_keys: bool = False, days: Sequence[date] | None = None) -> None:
    """Append the rows of ``new`` whose ``key`` is not stored at ``path``.

    Duplicate keys inside ``new`` are settled by keeping the smallest value,
    so the outcome does not depend on row order.  ``unique_keys=True`` states
    that ``new`` holds each key once (a slice aggregate grouped by that key),
    which skips the settling aggregation and its shuffle.  The distinct days
    of the batch (bounded by its time span) select the partitions to compare
    with; a caller that knows them passes ``days``, and ``new`` is then computed
    only once.
    """
    spark = new.sparkSession
    key = list(key)
    if unique_keys:
        batch = new.select(*key, value)
    else:
        batch = new.groupBy(*key).agg(F.min(value).alias(value))
    batch = batch.withColumn("day", day_of())
    if not has_data(spark, path):
        _append(batch, path)
        return
    if days is not None:
        _append(_absent(batch, path, key, days), path)
        return
    # The batch is read twice, for its days and for the write; keeping it
    # (spilling to disk as needed) saves computing ``new`` twice.  Lost
    # blocks are recomputed from the plan, so a lost executor costs time only.
    batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        touched = [r["day"] for r in batch.select("day").distinct().collect()]
        _append(_absent(batch, path, key, touched), path)
    finally:
        batch.unpersist()


def _absent(batch: DataFrame, path: str, key: list[str], days: Sequence[date]) -> DataFrame:
    stored = batch.sparkSession.read.parquet(path).filter(F.col("day").isin(list(days))).select(*key)
    return batch.join(stored, key, "left_anti")


def _append(batch: DataFrame, path: str) -> None:
    # Rebalance on the partition columns: AQE then writes few files per
    # (window_size, day) folder and splits the large ones (width 1 alone holds
    # about two thirds of all slice rows), instead of every task writing a
    # small file into every folder.
    batch.hint("rebalance", *PARTITIONS).write.mode("append").partitionBy(*PARTITIONS).parquet(path)
