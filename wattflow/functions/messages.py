"""Wire messages: JSON readings as the live feed delivers them.

A valid load message is a JSON object where ``property`` is 1 (a JSON integer
or an integer string; ``1.0`` is not), ``id`` and ``timestamp`` are JSON integers,
``value`` is a finite number (or a string holding one, without blanks), and
``plug_id``, ``household_id`` and ``house_id`` are integers given as JSON
numbers or integer strings.  Unknown fields are ignored.

Payloads are parsed once into a VARIANT, which keeps the JSON type of every
field, so a quoted ``"1"`` and a number ``1`` can be told apart -- a plain
``from_json`` would silently coerce one into the other.

Reading a VARIANT field by field is slow, and nearly all messages are flat objects in which
every field is valid.  ``plain_fields`` reads those with a typed ``from_json``; only the
others are parsed into a VARIANT.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattflow.functions.json_payloads import evaluated_once, flat_object, parsed_rows

INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
INTEGER_TEXT = r"^-?[0-9]+\z"
NUMBER_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

HIERARCHY = ("plug_id", "household_id", "house_id")

# A BIGINT takes JSON integers only; a STRING takes the text of a number or a string alike.
_PLAIN = "id BIGINT, timestamp BIGINT, property STRING, value STRING, {}".format(
    ", ".join(f"{c} STRING" for c in HIERARCHY))
_PLAIN_FIELDS = ("_kind", "id", "timestamp", "value", *HIERARCHY)

# Rejection reasons, in the order the checks run.
REASONS = ("not_json", "bad_property", "bad_id", "bad_timestamp", "bad_value",
           "bad_plug_id", "bad_household_id", "bad_house_id")


def _json_type(v: Column, name: str) -> Column:
    return F.schema_of_variant(F.variant_get(v, f"$.{name}", "variant"))


def _text(v: Column, name: str) -> Column:
    return F.try_variant_get(v, f"$.{name}", "string")


def _is_number(jtype: Column) -> Column:
    return jtype.isin(*INTEGER_TYPES, "FLOAT", "DOUBLE") | jtype.startswith("DECIMAL")


def _number(v: Column, name: str) -> Column:
    """DOUBLE of a JSON number or numeric string field, else null."""
    jtype, text = _json_type(v, name), _text(v, name)
    return (F.when(_is_number(jtype), F.try_variant_get(v, f"$.{name}", "double"))
            .when((jtype == "STRING") & text.rlike(NUMBER_TEXT), text.try_cast("double")))


def _finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def json_integer(variant, name: str) -> Column:
    """BIGINT of a JSON integer field, else null (quoted numbers do not count)."""
    v = F.col(variant) if isinstance(variant, str) else variant
    return F.when(_json_type(v, name).isin(*INTEGER_TYPES),
                  F.try_variant_get(v, f"$.{name}", "bigint"))


def _int(v: Column, name: str) -> Column:
    """INT of a JSON integer or integer string within range, else null."""
    jtype, text = _json_type(v, name), _text(v, name)
    ok = jtype.isin(*INTEGER_TYPES) | ((jtype == "STRING") & text.rlike(INTEGER_TEXT))
    return F.when(ok, text.try_cast("int"))


def message_fields(variant="_v") -> list[Column]:
    """Candidate fields of a parsed payload (nulls where a field fails its rule)."""
    v = F.col(variant) if isinstance(variant, str) else variant
    return [v.isNotNull().alias("_object"),
            _number(v, "property").alias("_property"),
            _int(v, "property").alias("_kind"),
            json_integer(v, "id").alias("id"),
            json_integer(v, "timestamp").alias("timestamp"),
            _number(v, "value").alias("value"),
            *[_int(v, c).alias(c) for c in HIERARCHY]]


def plain_fields(messages: DataFrame, keep, payload: str = "payload") -> DataFrame:
    """``(*keep, _plain)``: the fields of a flat message whose every field is valid, else null."""
    read = evaluated_once(messages.select(*keep, flat_object(payload, _PLAIN).alias("_m")))
    m = {c: F.col(f"_m.{c}") for c in ("property", "value", *HIERARCHY)}
    whole = {c: F.when(m[c].rlike(INTEGER_TEXT), m[c].try_cast("int")) for c in ("property", *HIERARCHY)}
    typed = evaluated_once(read.select(
        *keep, F.col("_m._corrupt").isNull().alias("_whole"), F.struct(
            whole["property"].alias("_kind"), "_m.id", "_m.timestamp",
            F.when(m["value"].rlike(NUMBER_TEXT), m["value"].try_cast("double")).alias("value"),
            *[whole[c].alias(c) for c in HIERARCHY]).alias("_plain")))
    valid = F.col("_whole") & _finite(F.col("_plain.value"))
    for c in _PLAIN_FIELDS:
        valid = valid & F.col(f"_plain.{c}").isNotNull()
    return typed.select(*keep, F.when(valid, F.col("_plain")).alias("_plain"))


def classify_messages(messages: DataFrame, keep=("seq", "payload"), load_property: int = 1) -> DataFrame:
    """Every message with its parsed fields and a ``status``.

    ``status`` is ``load`` for a valid load message, ``other`` for a message
    whose property is valid but not ``load_property`` (filtered, not
    rejected), or the first failing check of ``REASONS``.
    """
    # Parse once in its own projection; the field checks then read the VARIANT.
    rest = F.when(F.col("_plain").isNull(), F.col("payload"))
    parsed = parsed_rows(plain_fields(messages, keep), (*keep, "_plain"), rest).select(*keep, "_plain", *message_fields("_v"))
    prop, value, kind = F.col("_property"), F.col("value"), F.lit(int(load_property))
    status = (F.when(F.col("_plain._kind") == kind, F.lit("load")).when(F.col("_plain").isNotNull(), F.lit("other"))
              .when(~F.col("_object"), F.lit("not_json"))
              .when(~_finite(prop), F.lit("bad_property"))
              .when(~F.col("_kind").eqNullSafe(kind), F.lit("other"))
              .when(F.col("id").isNull(), F.lit("bad_id"))
              .when(F.col("timestamp").isNull(), F.lit("bad_timestamp"))
              .when(~_finite(value), F.lit("bad_value")))
    for c in HIERARCHY:
        status = status.when(F.col(c).isNull(), F.lit(f"bad_{c}"))
    fields = [F.coalesce(f"_plain.{c}", c).alias(c) for c in ("id", "timestamp", "value", *HIERARCHY)]
    return evaluated_once(parsed.select(*keep, *fields, status.otherwise(F.lit("load")).alias("status")))


def decode_readings(messages: DataFrame, keep=("seq",), load_property: int = 1) -> DataFrame:
    """Valid load messages as typed readings ``(*keep, id, timestamp, value, ids)``."""
    keep = tuple(keep)
    classified = classify_messages(messages, keep=keep + (("payload",) if "payload" not in keep else ()),
                                   load_property=load_property)
    return (classified.filter(F.col("status") == "load")
            .select(*keep, "id", "timestamp", "value", *HIERARCHY))


def rejected_messages(messages: DataFrame, keep=("seq",), load_property: int = 1) -> DataFrame:
    """Messages that fail decoding, with the first failing check as ``reason``."""
    keep = tuple(keep)
    classified = classify_messages(messages, keep=keep + (("payload",) if "payload" not in keep else ()),
                                   load_property=load_property)
    return (classified.filter(~F.col("status").isin("load", "other"))
            .select(*keep, "payload", F.col("status").alias("reason")))


def decimal_text(value: str) -> Column:
    """Shortest text that parses back to the same DOUBLE, without an exponent.

    Numbers beyond 20 digits before or 18 after the point keep their exponent.
    """
    v = F.col(value)
    text = v.cast("string")
    plain = F.regexp_replace(text.try_cast("decimal(38,18)").cast("string"), r"\.?0+$", "")
    return F.when(text.contains("E") & (plain.try_cast("double") == v), plain).otherwise(text)


def encode_readings(readings: DataFrame) -> DataFrame:
    """Readings as wire messages ``(id, payload)``; ``value``/``property`` as JSON strings.

    Rows without a value are not published.
    """
    payload = F.to_json(F.struct(
        F.col("id"), F.col("timestamp"),
        decimal_text("value").alias("value"),
        F.col("property").cast("string").alias("property"),
        *[F.col(c) for c in HIERARCHY]))
    return readings.filter(F.col("value").isNotNull()).select("id", payload.alias("payload"))
