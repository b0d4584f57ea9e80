"""The learned load model: its inputs against a plain version, and its error against the blended forecast."""

from __future__ import annotations

import statistics

import numpy as np
import pytest

from tests.conftest import data_folder, duck
from wattflow.operators import load_model
from wattflow.plans import forecasts
from wattflow.plans.sql_common import LOADS_SQL, house_sums_sql, plug_averages_sql

DAY = 86400

# Forecasts with what came, the slice they start from and the training median at that time of day.
OUTCOMES_SQL = f"""
WITH loads AS (SELECT *, timestamp < 1378245601 AS train FROM ({LOADS_SQL})),
plug_avg AS ({plug_averages_sql(by='train')}),
house_avg AS ({house_sums_sql(by='train')}),
slices AS (SELECT 'plug' AS level, * FROM plug_avg
           UNION ALL SELECT 'house', train, window_size, slice, house_id, -1, -1, average_load FROM house_avg),
medians AS (SELECT level, window_size, house_id, household_id, plug_id, slice % 86400 AS second, median(average_load) AS m
            FROM slices WHERE train GROUP BY ALL)
SELECT a.level, a.window_size, a.slice + 120 * a.window_size AS target, a.house_id, a.household_id, a.plug_id,
       a.average_load AS a, m, b.average_load AS actual
FROM slices a
LEFT JOIN slices b ON NOT b.train AND b.slice = a.slice + 120 * a.window_size AND (a.level, a.window_size, a.house_id,
     a.household_id, a.plug_id) = (b.level, b.window_size, b.house_id, b.household_id, b.plug_id)
LEFT JOIN medians n ON n.second = (a.slice + 120 * a.window_size) % 86400 AND (a.level, a.window_size, a.house_id,
     a.household_id, a.plug_id) = (n.level, n.window_size, n.house_id, n.household_id, n.plug_id)
WHERE NOT a.train
"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_error_is_at_most_that_of_the_blended_forecast(spark, folder):
    path = data_folder(folder)
    found = forecasts.learned_load_forecast(spark, path).toPandas()
    assert np.isfinite(found.forecast_load).all()
    found["target"] = found.timestamp.astype("datetime64[s]").astype("int64")
    found[["household_id", "plug_id"]] = found[["household_id", "plug_id"]].fillna(-1).astype(int)
    outcomes = duck(path).execute(OUTCOMES_SQL).df()
    both = outcomes.merge(found, on=["level", "window_size", "target", "house_id", "household_id", "plug_id"])
    assert len(both) == len(found) == len(outcomes)
    known = both.dropna(subset=["actual", "m"])
    for key, rows in known.groupby(["level", "window_size"]):
        if len(rows) >= 1000:
            learned, blended = (rows.actual - rows.forecast_load).abs().mean(), (rows.actual - (rows.a + rows.m) / 2).abs().mean()
            assert learned <= blended, (key, learned, blended)


def test_an_outcome_does_not_explain_itself(spark):
    hours = {(day, hour): float(10 * day + hour * hour) for day in range(4) for hour in (1, 2, 3, 5)}
    rows = [("train" if day < 3 else "test", "plug", 60, day * DAY + hour * 3600, 1, 1, 1, load) for (day, hour), load in hours.items()]
    averages = spark.createDataFrame(rows, "split string, level string, window_size int, slice long, house_id int, "
                                           "household_id int, plug_id int, average_load double")
    found = {r.target: r for r in load_model.forecast_inputs(averages).collect()}
    assert len(found) == len(rows)
    usual = statistics.median(v for (day, _), v in hours.items() if day < 3)
    for (day, hour), load in hours.items():
        r = found[day * DAY + (hour + 2) * 3600]
        others = [v for (d, h), v in hours.items() if d < 3 and d != day and h == hour + 2]
        outcome = hours.get((day, hour + 2)) if day < 3 else None
        assert (r.own, r.actual, r.usual) == (load, outcome, usual)
        assert r.same_time == (statistics.median(others) if others else usual)
        assert r.same_hour == pytest.approx(statistics.mean(others) if others else usual)


def test_weights_recover_a_known_mix(spark):
    rng = np.random.default_rng(3)
    loads = rng.uniform(0, 100, (4000, 4))
    actual = loads @ [0.1, 0.2, 0.3, 0.4]
    actual[::10] += 5000                         # made-up surges, which a fit of squares would follow
    rows = [("plug", 5, *map(float, x), float(y)) for x, y in zip(loads, actual)]
    inputs = spark.createDataFrame(rows, "level string, window_size int, own double, same_time double, same_hour double, "
                                         "usual double, actual double")
    assert load_model.fit_weights(inputs, passes=30)["plug", 5] == pytest.approx([0.1, 0.2, 0.3, 0.4], abs=0.05)
    assert load_model.fit_weights(inputs.filter("false")) == {}
