"""Medians of earlier days against looking up every earlier day."""

from __future__ import annotations

import random
import statistics

import pytest

from wattflow.operators.medians import archive_median

DAY = 86400


@pytest.mark.parametrize("lookback", [None, 3])
def test_medians_equal_a_lookup_of_every_earlier_day(spark, lookback):
    rng = random.Random(7)
    start, width = 5 * DAY + 1, 60
    rows = {(house, day * DAY + second): float(rng.randint(-3, 9)) for house in (0, 1, None) for day in range(40)
            for second in (0, 3600, 82800) if rng.random() < 0.8}
    df = spark.createDataFrame([(width, t, h, v) for (h, t), v in rows.items()], "window_size int, slice long, house_id int, average_load double")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "17")             # groups go on in the next batch
    try:
        got = {(r.house_id, r.slice): (r.target, r.archive_median, r.average_load) for r in archive_median(
            df, ["house_id"], start, slices=df, lookback_days=lookback, carry=("average_load",)).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(got) == len(rows)
    for (house, t), value in rows.items():
        target = t + 2 * width * 60
        earlier = [rows[house, s] for k in range(1, (lookback or 99) + 1) if (house, s := target - k * DAY) in rows and s >= start]
        assert got[house, t] == (target, statistics.median(earlier) if earlier else None, value)
