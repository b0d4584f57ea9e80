"""Headerless reading CSV: ``id,timestamp,value,property,plug_id,household_id,house_id``.

A line is well formed when, after dropping one trailing carriage return, it
has exactly seven comma-separated fields; ``id`` and ``timestamp`` are 64-bit
integers, ``property`` and the hierarchy ids 32-bit integers (optional minus,
digits only), and ``value`` a finite decimal number.  Nothing is trimmed.

Lines are parsed with built-in string expressions, so the same code serves a
table of lines and text files read by Spark (``read_reading_files``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattflow.functions.messages import INTEGER_TEXT, NUMBER_TEXT

FIELDS = ("id", "timestamp", "value", "property", "plug_id", "household_id", "house_id")
# Failure reasons, in the order they are checked.
LINE_REASONS = ("field_count", "bad_id", "bad_timestamp", "bad_value", "bad_property",
                "bad_hierarchy")


def _typed(text: Column, pattern: str, sql_type: str) -> Column:
    return F.when(text.rlike(pattern), text.try_cast(sql_type))


def parse_lines(lines: DataFrame, line_col: str = "line", keep=("file_name", "line_no")) -> DataFrame:
    """Parse every line: ``(*keep, ok, reason, id, ..., house_id)``; bad lines have null fields."""
    text = F.regexp_replace(F.col(line_col), r"\r\z", "")
    parts = F.split(text, ",", -1)
    staged = lines.select(*keep, F.size(parts).alias("_n"), parts.alias("_p"))
    p = F.col("_p")
    value = _typed(p[2], NUMBER_TEXT, "double")
    fields = {
        "id": _typed(p[0], INTEGER_TEXT, "bigint"),
        "timestamp": _typed(p[1], INTEGER_TEXT, "bigint"),
        "value": F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value),
        "property": _typed(p[3], INTEGER_TEXT, "int"),
        "plug_id": _typed(p[4], INTEGER_TEXT, "int"),
        "household_id": _typed(p[5], INTEGER_TEXT, "int"),
        "house_id": _typed(p[6], INTEGER_TEXT, "int"),
    }
    n_ok = F.col("_n") == F.lit(7)
    parsed = staged.select(*keep, n_ok.alias("_n_ok"),
                           *[F.when(n_ok, e).alias(k) for k, e in fields.items()])
    reason = (F.when(~F.col("_n_ok"), F.lit("field_count"))
              .when(F.col("id").isNull(), F.lit("bad_id"))
              .when(F.col("timestamp").isNull(), F.lit("bad_timestamp"))
              .when(F.col("value").isNull(), F.lit("bad_value"))
              .when(F.col("property").isNull(), F.lit("bad_property"))
              .when(F.col("plug_id").isNull() | F.col("household_id").isNull()
                    | F.col("house_id").isNull(), F.lit("bad_hierarchy")))
    ok = reason.isNull()
    return parsed.select(*keep, ok.alias("ok"), reason.alias("reason"),
                         *[F.when(ok, F.col(k)).alias(k) for k in FIELDS])


def strict_readings(lines: DataFrame, line_col: str = "line",
                    where=("file_name", "line_no")) -> DataFrame:
    """Typed readings of ``lines``; evaluating it fails on a malformed line.

    The failure names the line's ``where`` columns and the reason; no row is
    produced by a failed job, so a write of this frame commits nothing.
    """
    parsed = parse_lines(lines, line_col, keep=where)
    label = F.concat_ws(":", *[F.col(c).cast("string") for c in where])
    guard = F.when(~F.col("ok"), F.raise_error(
        F.concat(F.lit("malformed reading line "), label, F.lit(" ("), F.col("reason"), F.lit(")"))))
    return parsed.select(*[F.when(F.col("ok"), F.col(k))
                           .otherwise(guard.cast(parsed.schema[k].dataType)).alias(k)
                           for k in FIELDS])


class MalformedLineError(ValueError):
    """A strict load met a malformed reading line."""


def check_lines(lines: DataFrame, line_col: str = "line",
                where=("file_name", "line_no")) -> None:
    """Raise ``MalformedLineError`` naming the first malformed line in ``where`` order.

    A distributed top-1 over the malformed lines only: one row at most
    reaches the driver, and nothing is written when a line is bad.
    """
    parsed = parse_lines(lines, line_col, keep=where)
    bad = parsed.filter(~F.col("ok")).orderBy(*where).select(*where, "reason").first()
    if bad is not None:
        label = ":".join(str(bad[c]) for c in where)
        raise MalformedLineError(f"malformed reading line {label} ({bad['reason']})")


def read_reading_files(spark: SparkSession, paths) -> DataFrame:
    """Strictly load headerless reading CSV files; a malformed line fails the load."""
    lines = spark.read.text(paths).select(F.col("_metadata.file_name").alias("file_name"),
                                          F.col("value").alias("line"))
    return strict_readings(lines, where=("file_name",))


def write_reading_csv(readings: DataFrame, path: str) -> None:
    """Write readings as headerless CSV lines, values with exactly three decimals."""
    readings_csv_lines(readings).select("line").write.mode("errorifexists").text(path)


def three_decimals(value) -> Column:
    """Text of a DOUBLE rounded half away from zero to exactly three decimals.

    ``round`` on a DOUBLE rounds its shortest decimal text, so ``1.0005``
    gives ``1.001`` and ``0.00049999999999`` gives ``0.000``; the rounded
    value is then only formatted (its text has at most three decimals, so
    the DECIMAL cast is exact).  Rounding through a fixed-scale DECIMAL first
    would round twice.  Null stays empty when used in a CSV line.
    """
    v = F.col(value) if isinstance(value, str) else value
    return F.round(v, 3).cast("decimal(38,3)").cast("string")


def readings_csv_lines(readings: DataFrame) -> DataFrame:
    """``(id, line)`` per reading: the seven fields joined by commas, no quoting."""
    parts = [F.col("id").cast("string"), F.col("timestamp").cast("string"),
             F.coalesce(three_decimals("value"), F.lit("")),
             *[F.col(c).cast("string") for c in ("property", "plug_id", "household_id", "house_id")]]
    return readings.select("id", F.concat_ws(",", *[F.coalesce(p, F.lit("")) for p in parts]).alias("line"))
