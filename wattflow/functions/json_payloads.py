"""JSON payload parsing shared by the message and alert decoders.

Payloads are parsed into a VARIANT once per row.  Two details keep it once:
the object test looks at the text instead of walking the parsed value, and
``evaluated_once`` stops Catalyst from copying the parse into later filters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Text that opens and closes as a JSON object, white space around it allowed.
OBJECT_TEXT = r"(?s)^\s*\{.*\}\s*$"
_TYPED_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt", "allowSingleQuotes": "false",
                  "allowNonNumericNumbers": "false"}


def parsed_object(payload="payload") -> Column:
    """VARIANT of a payload that is a complete JSON object, else null.

    The parser stops after the first JSON value.  Inside brackets it has to read on to
    the end, so other text after the object fails and a second object shows up.
    """
    p = F.col(payload) if isinstance(payload, str) else payload
    listed = F.try_parse_json(F.concat(F.lit("["), p, F.lit("]")))
    # The one-element array binds the parsed value, so that it is computed once.
    alone = F.transform(F.array(listed), lambda v: F.when(
        F.try_variant_get(v, "$[1]", "variant").isNull(), F.try_variant_get(v, "$[0]", "variant")))
    return F.when(p.rlike(OBJECT_TEXT), F.get(alone, F.lit(0)))


def flat_object(payload: str, fields: str) -> Column:
    """Fields of a payload that is an object without inner objects, read in the types ``fields``, else null.

    ``_corrupt`` is set where a value does not have its type.  The first closing bracket
    ends the text, so nothing can follow the object.
    """
    p = F.col(payload)
    flat = p.startswith("{") & (F.locate("}", p) == F.length(p))
    return F.from_json(F.when(flat, p), f"{fields}, _corrupt STRING", _TYPED_OPTIONS)


def evaluated_once(df: DataFrame) -> DataFrame:
    """Pin ``df``'s columns so later filters cannot re-inline their expressions.

    Catalyst pushes a filter below a projection by substituting the projected
    expressions into the condition, which would re-run the JSON parse once per
    use of the column.  A filter cannot move below a generator that produces the
    columns it reads, so emitting the row through a one-element ``inline``
    makes every expression above it read computed values.
    """
    return df.select(F.inline(F.array(F.struct(*df.columns))))


def parsed_rows(df: DataFrame, keep, payload: str = "payload") -> DataFrame:
    """``(*keep, _v)`` for all rows, parsed once; ``_v`` is null unless the payload is an object.

    Of a field that an object repeats, the last value counts; Spark's parser allows
    repeated fields by a session setting, which this turns on.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return evaluated_once(df.select(*keep, parsed_object(payload).alias("_v")))


def object_rows(df: DataFrame, keep, payload: str = "payload") -> DataFrame:
    """``(*keep, _v)`` for the rows whose payload is a JSON object, parsed once."""
    return parsed_rows(df, keep, payload).filter(F.col("_v").isNotNull())
