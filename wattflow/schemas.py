"""Fixed schemas of the tables the jobs read and write (never inferred)."""

from pyspark.sql import types as T

READINGS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("property", T.IntegerType()),
    T.StructField("plug_id", T.IntegerType()),
    T.StructField("household_id", T.IntegerType()),
    T.StructField("house_id", T.IntegerType()),
])

READING_COLUMNS = tuple(f.name for f in READINGS.fields)

MEASUREMENTS = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("timestamp", T.TimestampType(), False),
    T.StructField("value", T.DoubleType(), False),
    T.StructField("plug_id", T.IntegerType(), False),
    T.StructField("household_id", T.IntegerType(), False),
    T.StructField("house_id", T.IntegerType(), False),
])

PLUG_AVERAGE = T.StructType([
    T.StructField("window_size", T.IntegerType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("house_id", T.IntegerType()),
    T.StructField("household_id", T.IntegerType()),
    T.StructField("plug_id", T.IntegerType()),
    T.StructField("average_load", T.DoubleType()),
])

HOUSE_AVERAGE = T.StructType([
    T.StructField("window_size", T.IntegerType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("house_id", T.IntegerType()),
    T.StructField("average_load", T.DoubleType()),
])

PLUG_FORECAST = T.StructType([*PLUG_AVERAGE.fields[:-1], T.StructField("forecast_load", T.DoubleType())])
HOUSE_FORECAST = T.StructType([*HOUSE_AVERAGE.fields[:-1], T.StructField("forecast_load", T.DoubleType())])

MESSAGES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("arrival_time", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

ALERT_MESSAGES = T.StructType([
    T.StructField("channel", T.StringType()),
    T.StructField("payload", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

READING_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

CHANNEL_ALERTS = T.StructType(ALERT_MESSAGES.fields[:2])

# Typed alert, one row per fired check; house alerts have null sub-ids.
ALERT_COLUMNS = ("type", "anomaly_type", "window_size", "timestamp", "house_id",
                 "household_id", "plug_id", "value", "avg", "min", "max",
                 "threshold_percent")

# Alert JSON field names, in the order they are written on the wire.
ALERT_JSON_FIELDS = ("type", "anomalyType", "windowSize", "timestamp", "houseId",
                     "householdId", "plugId", "value", "avg", "min", "max",
                     "anomalyThresholdPercent")

PLUG_CHANNEL = "anomaly:plug"
HOUSE_CHANNEL = "anomaly:house"
PLUG_ALERT_TYPE = "PLUG_ANOMALY"
HOUSE_ALERT_TYPE = "HOUSE_ANOMALY"
