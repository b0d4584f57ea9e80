"""Jobs over received alerts (the ``alert_messages`` table): decoding, display, recent list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattflow.config import RECENT_ALERTS, SECONDS_PER_DAY
from wattflow.functions import alert_text as txt
from wattflow.functions.alert_json import alert_fields, decode_alerts as _decode
from wattflow.functions.json_payloads import object_rows
from wattflow.functions.messages import json_integer
from wattflow.schemas import ALERT_MESSAGES
from wattflow.session import fresh_path
from wattflow.sources.alert_channels import publish_alerts, read_alert_channels
from wattflow.sources.tables import read_table, stream_path

LATEST_DAY = 100_000_000          # days from 1970 that a timestamp can hold, rounded down


def received_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "alert_messages")


def decode_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Typed alerts of every received payload that is a complete JSON object."""
    return _decode(received_alerts(spark, folder))


def _parsed(spark: SparkSession, folder: str) -> DataFrame:
    return object_rows(received_alerts(spark, folder), ("channel", "payload"))


def alert_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Severity, title and summary of each received alert by its anomaly type."""
    parsed = _parsed(spark, folder)
    kind = F.try_variant_get("_v", "$.anomalyType", "string")
    return parsed.select("channel", "payload", *txt.severity_columns(kind))


def alert_description(spark: SparkSession, folder: str) -> DataFrame:
    """Scope line, sentence and display values of each received alert."""
    typed = _parsed(spark, folder).select("payload", *alert_fields("_v"))
    return typed.select(
        "payload",
        txt.scope_line("house_id", "household_id", "plug_id").alias("scope"),
        txt.message("anomaly_type", "house_id", "household_id", "plug_id").alias("message"),
        *[txt.display_number(c).alias(f"{c}_text") for c in ("value", "avg", "min", "max")])


def recent_alerts(spark: SparkSession, folder: str, k: int = RECENT_ALERTS) -> DataFrame:
    """The ``k`` newest alerts by slice end, newest first, ranked 1..k.

    ``orderBy(...).limit(k)`` plans as a top-k (each partition keeps its
    best ``k``), so nothing but ``k`` rows per partition moves; the final
    ranking window runs over those ``k`` rows only.
    """
    typed = _parsed(spark, folder).select("channel", "payload", *alert_fields("_v"))
    typed = typed.withColumn(
        "slice_end", F.col("timestamp") + F.col("window_size").cast("bigint") * F.lit(60))
    order = [F.col("slice_end").desc_nulls_last(),
             *[F.col(c).asc_nulls_first() for c in
               ("window_size", "house_id", "household_id", "plug_id", "anomaly_type")],
             F.col("payload").asc_nulls_first(), F.col("channel").asc_nulls_first()]
    top = typed.orderBy(*order).limit(int(k))
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "slice_end", "channel", "payload")


def alert_channel_files(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Publish received alerts as a stream into a folder for each channel, and read them back.

    A later call with the same ``out_path`` adds the alerts that arrived since.
    """
    out_path = out_path or fresh_path(spark, "alert-channels")
    received = spark.readStream.schema(ALERT_MESSAGES).parquet(stream_path(folder, "alert_messages"))
    publish_alerts(received, f"{out_path}/channels", f"{out_path}/checkpoint").awaitTermination()
    return read_alert_channels(spark, f"{out_path}/channels")


def alert_log(spark: SparkSession, folder: str) -> DataFrame:
    """When was each alert detected, how severe is it and what does it concern?

    Alerts without a time of receipt take the time in their payload.  Times are UTC,
    whatever the session's time zone.  A time too far off for a timestamp counts as unknown.
    """
    received = object_rows(received_alerts(spark, folder), ("channel", "payload", "received_at"))
    typed = received.select("channel", "payload", "received_at", *alert_fields("_v"))
    seconds = F.coalesce(F.unix_seconds("received_at"), "timestamp")
    day, second = F.floor(seconds / SECONDS_PER_DAY), F.pmod(seconds, F.lit(SECONDS_PER_DAY))
    detected = F.when(F.abs(day) < LATEST_DAY, F.lit("1970-01-01").cast("timestamp_ntz")
                      + F.make_dt_interval(days=day.cast("int"), secs=second.cast("decimal(18,6)")))
    return typed.select(
        "channel", "payload", F.coalesce(detected.cast("string"), F.lit("Unknown")).alias("detected"),
        txt.severity_columns("anomaly_type")[0],
        txt.scope_line("house_id", "household_id", "plug_id").alias("scope"))


INCIDENT_KEY = ("channel", "house_id", "household_id", "plug_id")
SEVERITIES = ("LOW", "WARNING", "HIGH")             # in rising order


def alert_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts of one plug or house that overlap or touch in time, joined into incidents.

    An alert delivered twice counts once.  Alerts with the same start are combined first,
    so a key's window holds one row per start.  A new incident begins where an alert starts
    after the end of all earlier ones.
    """
    once = received_alerts(spark, folder).select("channel", "payload").distinct()
    parsed = object_rows(once, ("channel", "payload"))
    typed = parsed.select("channel", *alert_fields("_v"), json_integer("_v", "timestamp").alias("start"),
                          json_integer("_v", "windowSize").alias("minutes"))
    rank = F.array_position(F.lit(list(SEVERITIES)), txt.severity_columns("anomaly_type")[0])
    starts = (typed.filter("start IS NOT NULL AND minutes IS NOT NULL")
              .groupBy(*INCIDENT_KEY, "start")
              .agg(F.max(F.col("start") + F.col("minutes") * 60).alias("end"), F.count(F.lit(1)).alias("n"),
                   F.max(rank).alias("rank")))
    in_order = Window.partitionBy(*INCIDENT_KEY).orderBy("start")
    before = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("start") > before, F.lit(True)).cast("int")
    numbered = starts.withColumn("begins", begins).withColumn("incident", F.sum("begins").over(in_order))
    return (numbered.groupBy(*INCIDENT_KEY, "incident")
            .agg(F.timestamp_seconds(F.min("start")).alias("started"), F.timestamp_seconds(F.max("end")).alias("ended"),
                 F.sum("n").alias("alerts"), F.element_at(F.lit(list(SEVERITIES)), F.max("rank").cast("int")).alias("severity"))
            .drop("incident"))


# --- DuckDB statements of the same results -------------------------------------------

_VALID = "json_valid(payload) AND json_type(CASE WHEN json_valid(payload) THEN payload ELSE '0' END) = 'OBJECT'"

TYPED_ALERTS_SQL = f"""
SELECT channel, received_at, payload,
       payload->>'$.type' AS type, payload->>'$.anomalyType' AS anomaly_type,
       TRY_CAST(payload->>'$.windowSize' AS INT) AS window_size,
       TRY_CAST(payload->>'$.timestamp' AS BIGINT) AS timestamp,
       TRY_CAST(payload->>'$.houseId' AS INT) AS house_id,
       TRY_CAST(payload->>'$.householdId' AS INT) AS household_id,
       TRY_CAST(payload->>'$.plugId' AS INT) AS plug_id,
       TRY_CAST(payload->>'$.value' AS DOUBLE) AS value,
       TRY_CAST(payload->>'$.avg' AS DOUBLE) AS avg,
       TRY_CAST(payload->>'$.min' AS DOUBLE) AS min,
       TRY_CAST(payload->>'$.max' AS DOUBLE) AS max,
       TRY_CAST(payload->>'$.anomalyThresholdPercent' AS INT) AS threshold_percent
FROM alert_messages WHERE {_VALID}
"""

DECODE_ALERTS_SQL = f"SELECT * EXCLUDE (payload) FROM ({TYPED_ALERTS_SQL})"

ALERT_SEVERITY_SQL = f"""
SELECT channel, payload,
  CASE upper(coalesce(payload->>'$.anomalyType', '')) WHEN 'MAX' THEN 'HIGH' WHEN 'AVG' THEN 'WARNING'
       WHEN 'MIN' THEN 'LOW' ELSE 'WARNING' END AS severity,
  CASE upper(coalesce(payload->>'$.anomalyType', ''))
       WHEN 'MAX' THEN 'High energy consumption detected'
       WHEN 'AVG' THEN 'Unusual energy consumption detected'
       WHEN 'MIN' THEN 'Low energy consumption detected'
       ELSE 'Anomalous device activity detected' END AS title,
  CASE upper(coalesce(payload->>'$.anomalyType', ''))
       WHEN 'MAX' THEN 'Consumption exceeded its historical maximum.'
       WHEN 'AVG' THEN 'Consumption is significantly above the historical average.'
       WHEN 'MIN' THEN 'Consumption is significantly below the historical baseline.'
       ELSE 'Consumption behavior differs from historical baseline.' END AS summary
FROM alert_messages WHERE {_VALID}
"""


def _fmt_sql(x: str) -> str:
    return (f"CASE WHEN {x} IS NULL THEN 'N/A' WHEN floor({x}) = {x} THEN CAST(CAST({x} AS BIGINT) AS VARCHAR) "
            f"ELSE (CASE WHEN {x} < 0 THEN '-' ELSE '' END) "
            f"|| CAST(CAST(CAST(abs({x}) AS VARCHAR) AS DECIMAL(38,2)) AS VARCHAR) END")


ALERT_DESCRIPTION_SQL = f"""
WITH a AS ({TYPED_ALERTS_SQL}),
b AS (SELECT *, {_fmt_sql('plug_id::DOUBLE')} AS p, {_fmt_sql('household_id::DOUBLE')} AS hh,
             {_fmt_sql('house_id::DOUBLE')} AS h FROM a)
SELECT payload,
  concat_ws(' · ', CASE WHEN plug_id IS NOT NULL THEN 'Device ' || p END,
                   CASE WHEN household_id IS NOT NULL THEN 'Household ' || hh END,
                   'House ' || h) AS scope,
  (CASE WHEN plug_id IS NOT NULL THEN 'Device ' || p ||
        (CASE WHEN household_id IS NOT NULL THEN ' in Household ' || hh ELSE '' END)
        ELSE 'House ' || h END) ||
  CASE upper(coalesce(anomaly_type, ''))
       WHEN 'MAX' THEN ' exceeded its historical maximum consumption.'
       WHEN 'AVG' THEN ' is consuming significantly more energy than its historical average.'
       WHEN 'MIN' THEN ' is consuming significantly less energy than its historical baseline.'
       ELSE ' is showing anomalous consumption behavior compared with historical baseline.' END
    AS message,
  {_fmt_sql('value')} AS value_text, {_fmt_sql('avg')} AS avg_text,
  {_fmt_sql('min')} AS min_text, {_fmt_sql('max')} AS max_text
FROM b
"""

RECENT_ALERTS_SQL = f"""
WITH r AS (SELECT *, timestamp + window_size * 60 AS slice_end FROM ({TYPED_ALERTS_SQL}))
SELECT (row_number() OVER (ORDER BY slice_end DESC NULLS LAST, window_size ASC NULLS FIRST,
        house_id ASC NULLS FIRST, household_id ASC NULLS FIRST, plug_id ASC NULLS FIRST,
        anomaly_type ASC NULLS FIRST, payload ASC NULLS FIRST, channel ASC NULLS FIRST))::INT AS rank,
       slice_end, channel, payload
FROM r
QUALIFY rank <= 30
"""

_SEVERITY = ("CASE upper(coalesce(anomaly_type, '')) WHEN 'MAX' THEN 'HIGH' WHEN 'MIN' THEN 'LOW' ELSE 'WARNING' END")

ALERT_LOG_SQL = f"""
SELECT channel, payload,
       coalesce(strftime(coalesce(received_at, to_timestamp(timestamp)), '%Y-%m-%d %H:%M:%S'), 'Unknown') AS detected,
       {_SEVERITY} AS severity,
       concat_ws(' · ', 'Device ' || plug_id, 'Household ' || household_id,
                 'House ' || coalesce(house_id::VARCHAR, 'N/A')) AS scope
FROM ({TYPED_ALERTS_SQL})
"""

ALERT_INCIDENTS_SQL = f"""
WITH a AS (
  SELECT DISTINCT channel, payload, house_id, household_id, plug_id, timestamp AS s,
         timestamp + window_size * 60 AS e, {_SEVERITY} AS severity
  FROM ({TYPED_ALERTS_SQL})
  WHERE json_type(payload, '$.timestamp') IN ('BIGINT', 'UBIGINT') AND json_type(payload, '$.windowSize') IN ('BIGINT', 'UBIGINT')),
b AS (SELECT *, coalesce(s > max(e) OVER (PARTITION BY channel, house_id, household_id, plug_id ORDER BY s, e, payload
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS begins FROM a),
c AS (SELECT *, sum(begins::INT) OVER (PARTITION BY channel, house_id, household_id, plug_id ORDER BY s, e, payload
                                       ROWS UNBOUNDED PRECEDING) AS incident FROM b)
SELECT channel, house_id, household_id, plug_id, to_timestamp(min(s)) AS started, to_timestamp(max(e)) AS ended,
       count(*) AS alerts, CASE WHEN bool_or(severity = 'HIGH') THEN 'HIGH' WHEN bool_or(severity = 'WARNING') THEN 'WARNING'
                                ELSE 'LOW' END AS severity
FROM c GROUP BY channel, house_id, household_id, plug_id, incident
"""
