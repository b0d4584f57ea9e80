"""Shared DuckDB SQL fragments for the check queries.

They restate, in plain SQL over the input tables registered as views, how
load readings become slice averages, with the same fixed-point sums
(BIGINT multiples of 1e-9) as the Spark jobs.
"""

# Eight slice widths in minutes.
WINDOW_SIZES_SQL = "SELECT unnest([1, 5, 10, 15, 20, 30, 60, 120]) AS window_size"

LOADS_SQL = "SELECT * FROM readings WHERE property = 1 AND value IS NOT NULL"


def plug_averages_sql(loads: str = "loads", by: str = "") -> str:
    """Plug slice averages of the rows of CTE ``loads`` for all eight widths."""
    by_sel = f"{by}, " if by else ""
    return f"""
    SELECT {by_sel}s.window_size,
           l.timestamp - (((l.timestamp % (s.window_size * 60)) + s.window_size * 60)
                          % (s.window_size * 60)) AS slice,
           l.house_id, l.household_id, l.plug_id,
           CAST(sum(CAST(floor(l.value * CAST(1e9 AS DOUBLE) + 0.5) AS BIGINT)) AS BIGINT)::DOUBLE
             / (count(*)::DOUBLE * CAST(1e9 AS DOUBLE)) AS average_load
    FROM {loads} l CROSS JOIN ({WINDOW_SIZES_SQL}) s
    GROUP BY ALL"""


def house_sums_sql(plugs: str = "plug_avg", by: str = "") -> str:
    """House slice values: fixed-point sum of the plug averages of CTE ``plugs``."""
    by_sel = f"{by}, " if by else ""
    return f"""
    SELECT {by_sel}window_size, slice, house_id,
           CAST(sum(CAST(floor(average_load * CAST(1e9 AS DOUBLE) + 0.5) AS BIGINT)) AS BIGINT)::DOUBLE
             / CAST(1e9 AS DOUBLE) AS average_load
    FROM {plugs}
    GROUP BY ALL"""


def exact_median_sql(col: str) -> str:
    """Exact median: middle value, or the mean of the two middle values."""
    return (f"(list_sort(list({col}))[(count({col}) + 1) // 2]"
            f" + list_sort(list({col}))[count({col}) // 2 + 1]) / 2")
