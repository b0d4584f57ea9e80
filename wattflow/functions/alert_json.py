"""Alert JSON: encoding for the alert channels and decoding of received alerts.

An alert travels as a flat JSON object of twelve camelCase fields in a fixed
order, with explicit JSON nulls (house alerts have no household or plug) and
the slice start in epoch seconds.

Alerts written that way are read back by a typed ``from_json``.  Only other payloads are
parsed into a VARIANT, which takes longer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattflow.functions.json_payloads import evaluated_once, flat_object, parsed_rows
from wattflow.schemas import (ALERT_COLUMNS, ALERT_JSON_FIELDS, HOUSE_ALERT_TYPE, HOUSE_CHANNEL,
                              PLUG_CHANNEL)

# JSON field of each typed alert column, and the SQL type it is read as.
_FIELD_TYPES = (("type", "type", "string"), ("anomaly_type", "anomalyType", "string"),
                ("window_size", "windowSize", "int"), ("timestamp", "timestamp", "bigint"),
                ("house_id", "houseId", "int"), ("household_id", "householdId", "int"),
                ("plug_id", "plugId", "int"), ("value", "value", "double"),
                ("avg", "avg", "double"), ("min", "min", "double"), ("max", "max", "double"),
                ("threshold_percent", "anomalyThresholdPercent", "int"))
_PLAIN = ", ".join(f"{name} {sql_type}" for _, name, sql_type in _FIELD_TYPES)
# Text that reads the same whether it was written as a JSON string or not.
_PLAIN_TEXT = r"^[A-Za-z_]+\z"


def channel_of(alert_type) -> Column:
    """Channel of a typed alert: house alerts to ``anomaly:house``, others to ``anomaly:plug``."""
    t = F.col(alert_type) if isinstance(alert_type, str) else alert_type
    return F.when(t == F.lit(HOUSE_ALERT_TYPE), F.lit(HOUSE_CHANNEL)).otherwise(F.lit(PLUG_CHANNEL))


def encode_alerts(alerts: DataFrame) -> DataFrame:
    """Typed alerts to ``(channel, payload)``; nulls are written as JSON null."""
    fields = [F.col(col).alias(name) for col, name in zip(ALERT_COLUMNS, ALERT_JSON_FIELDS)]
    payload = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    return alerts.select(channel_of("type").alias("channel"), payload.alias("payload"))


def alert_fields(variant="_v") -> list[Column]:
    """Typed alert columns read by name from an alert VARIANT."""
    v = F.col(variant) if isinstance(variant, str) else variant
    return [F.try_variant_get(v, f"$.{name}", sql_type).alias(col)
            for col, name, sql_type in _FIELD_TYPES]


def plain_alerts(received: DataFrame, keep) -> DataFrame:
    """``(*keep, payload, _plain)``: the fields of a flat alert in the types it is written with, else null."""
    columns = dict.fromkeys((*keep, "payload"))
    read = evaluated_once(received.select(*columns, flat_object("payload", _PLAIN).alias("_m")))
    valid = F.col("_m").isNotNull() & F.col("_m._corrupt").isNull()
    for name in (name for _, name, sql_type in _FIELD_TYPES if sql_type == "string"):
        valid = valid & (F.col(f"_m.{name}").isNull() | F.col(f"_m.{name}").rlike(_PLAIN_TEXT))
    return read.select(*columns, F.when(valid, F.col("_m")).alias("_plain"))


def decode_alerts(received: DataFrame, keep=("channel", "received_at")) -> DataFrame:
    """Parse alert payloads; rows whose payload is not a complete JSON object are dropped."""
    rest = F.when(F.col("_plain").isNull(), F.col("payload"))
    parsed = parsed_rows(plain_alerts(received, keep), (*keep, "_plain"), rest)
    other = F.when(F.col("_v").isNotNull(), F.struct(*alert_fields("_v")))
    plain = F.when(F.col("_plain").isNotNull(), F.struct(*[F.col(f"_plain.{name}").alias(col) for col, name, _ in _FIELD_TYPES]))
    return parsed.filter("_plain IS NOT NULL OR _v IS NOT NULL").select(*keep, F.inline(F.array(F.coalesce(plain, other))))
