"""Fixed-point load sums.

Loads are summed as whole multiples of ``1 / scale`` and divided once at the
end.  Integer sums are exact and associative, so a slice average is the same
whether it is summed from raw rows or rolled up from smaller partial sums, and
the same on any number of partitions.  ``scale=None`` means plain doubles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Units are summed in two parts, multiples of HIGH and the rest below it.  Each part
# stays far from the BIGINT limit, so sums of any realistic size are exact.
HIGH = 2**32


def unit_parts(value, scale) -> tuple[Column, Column]:
    """A DOUBLE load rounded to multiples of ``1 / scale``, as ``(high, low)`` BIGINT parts.

    Without a scale, the plain load and zero.
    """
    if scale is None:
        return _col(value), F.lit(0).cast("bigint")
    units = _col(value) * F.lit(float(scale)) + F.lit(0.5)
    high = F.floor(units / F.lit(float(HIGH)))
    return high, F.floor(units - high.cast("double") * F.lit(float(HIGH)))


def joined_parts(high: Column, low: Column, scale) -> Column:
    """Summed parts as one number: DECIMAL units, or a DOUBLE load without a scale."""
    if scale is None:
        return high
    return high.cast("decimal(27,0)") * F.lit(HIGH).cast("decimal(10,0)") + low.cast("decimal(27,0)")


def units_sum(value, scale, over=None) -> Column:
    """Exact sum of a load column, as an aggregate or over the window ``over``."""
    high, low = (F.sum(part) for part in unit_parts(value, scale))
    if over is not None:
        high, low = high.over(over), low.over(over)
    return joined_parts(high, low, scale)


def units_mean(total, count, scale) -> Column:
    """Mean from a units sum and a row count, as one IEEE division."""
    total, count = _col(total), _col(count)
    if scale is None:
        return total / count
    return total.cast("double") / (count.cast("double") * F.lit(float(scale)))


def units_value(total, scale) -> Column:
    """A units sum back to a DOUBLE load."""
    total = _col(total)
    if scale is None:
        return total
    return total.cast("double") / F.lit(float(scale))
