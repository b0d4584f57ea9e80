"""Parquet table access by name inside a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def stream_path(folder: str, name: str) -> str:
    """Path of a table for a file stream, which takes a single file only as a pattern."""
    return f"{folder.rstrip('/')}/{name}.parque[t]"
