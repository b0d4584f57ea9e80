"""Presentation of received alerts: severity, titles and sentences.

Everything is keyed by the upper-cased anomaly type, so ``max`` and ``MAX``
agree; an unknown or missing type gets the generic wording.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Severity, title and summary per anomaly type, then the generic fallback.
SEVERITY = {
    "MAX": ("HIGH", "High energy consumption detected",
            "Consumption exceeded its historical maximum."),
    "AVG": ("WARNING", "Unusual energy consumption detected",
            "Consumption is significantly above the historical average."),
    "MIN": ("LOW", "Low energy consumption detected",
            "Consumption is significantly below the historical baseline."),
}
OTHER_SEVERITY = ("WARNING", "Anomalous device activity detected",
                  "Consumption behavior differs from historical baseline.")

# Message sentence after the scope, per anomaly type, then the fallback.
MESSAGE_TAIL = {
    "MAX": " exceeded its historical maximum consumption.",
    "AVG": " is consuming significantly more energy than its historical average.",
    "MIN": " is consuming significantly less energy than its historical baseline.",
}
OTHER_MESSAGE_TAIL = " is showing anomalous consumption behavior compared with historical baseline."

SCOPE_SEPARATOR = " · "


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def type_key(anomaly_type) -> Column:
    """Upper-cased anomaly type, empty when missing."""
    return F.upper(F.coalesce(_col(anomaly_type), F.lit("")))


def _lookup(key: Column, table: dict, other: str) -> Column:
    expr = None
    for name, text in table.items():
        expr = (F.when(key == F.lit(name), F.lit(text)) if expr is None
                else expr.when(key == F.lit(name), F.lit(text)))
    return expr.otherwise(F.lit(other))


def severity_columns(anomaly_type) -> list[Column]:
    """``severity``, ``title`` and ``summary`` of an anomaly-type column."""
    key = type_key(anomaly_type)
    names = ("severity", "title", "summary")
    return [_lookup(key, {k: v[i] for k, v in SEVERITY.items()}, OTHER_SEVERITY[i]).alias(n)
            for i, n in enumerate(names)]


def display_number(x) -> Column:
    """Display text of a number: ``N/A`` for null, whole numbers bare, else two decimals.

    Two decimals round the number's decimal text, halves away from zero: ``27.755``
    shows ``27.76`` and ``-1.005`` shows ``-1.01``.  A negative number keeps its sign.
    """
    v = _col(x).cast("double")
    small = F.abs(v) < F.lit(2.0**63)
    frac = F.concat(F.when(v < 0, F.lit("-")).otherwise(F.lit("")),
                    F.abs(v).cast("string").cast("decimal(38,2)").cast("string"))
    return (F.when(v.isNull(), F.lit("N/A"))
            .when(F.rint(v) != v, frac)
            .when(small, v.cast("bigint").cast("string"))
            .otherwise(F.format_string("%.0f", v)))


def scope_line(house_id, household_id, plug_id) -> Column:
    """``Device P · Household H · House X``, leaving out absent parts."""
    return F.concat_ws(
        SCOPE_SEPARATOR,
        F.when(_col(plug_id).isNotNull(), F.concat(F.lit("Device "), display_number(plug_id))),
        F.when(_col(household_id).isNotNull(),
               F.concat(F.lit("Household "), display_number(household_id))),
        F.concat(F.lit("House "), display_number(house_id)))


def scope_subject(house_id, household_id, plug_id) -> Column:
    """Sentence subject: ``Device P in Household H`` for a plug, else ``House X``."""
    household = F.when(_col(household_id).isNotNull(),
                       F.concat(F.lit(" in Household "), display_number(household_id))
                       ).otherwise(F.lit(""))
    return (F.when(_col(plug_id).isNotNull(),
                   F.concat(F.lit("Device "), display_number(plug_id), household))
            .otherwise(F.concat(F.lit("House "), display_number(house_id))))


def message(anomaly_type, house_id, household_id, plug_id) -> Column:
    """Alert sentence by upper-cased anomaly type."""
    tail = _lookup(type_key(anomaly_type), MESSAGE_TAIL, OTHER_MESSAGE_TAIL)
    return F.concat(scope_subject(house_id, household_id, plug_id), tail)
