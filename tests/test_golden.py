"""Small hand-worked cases of the averaging, forecasting and anomaly rules."""

from __future__ import annotations

from pyspark.sql import functions as F

from wattflow.config import HOUSE_KEY, PLUG_KEY
from wattflow.operators import anomalies as an
from wattflow.operators import averages as avg
from wattflow.operators import forecasts as fc
from wattflow.operators.readings import load_readings
from wattflow.schemas import READINGS

T0 = 1377986400
DAY = 86400


def readings(spark, rows):
    return spark.createDataFrame(rows, READINGS)


def test_averages_g1(spark):
    rows = [(1, T0 + 1, 10.0, 1, 0, 0, 0), (2, T0 + 10, 20.0, 1, 0, 0, 0),
            (3, T0 + 20, 999.0, 0, 0, 0, 0), (4, T0 + 30, 5.0, 1, 0, 1, 0),
            (5, T0 + 59, 7.0, 1, 0, 0, 1), (6, T0 + 60, 60.0, 1, 0, 0, 0),
            (7, T0 + 240, 0.0, 1, 0, 1, 0)]
    loads = load_readings(readings(spark, rows))
    plugs = avg.slice_averages(loads, "plug", [1, 5])
    got = {(r.window_size, r.slice - T0, r.house_id, r.household_id, r.plug_id): r.average_load
           for r in plugs.collect()}
    assert got[(1, 0, 0, 0, 0)] == 15 and got[(1, 0, 0, 1, 0)] == 5 and got[(1, 0, 1, 0, 0)] == 7
    assert got[(1, 60, 0, 0, 0)] == 60 and got[(1, 240, 0, 1, 0)] == 0
    assert got[(5, 0, 0, 0, 0)] == 30  # not 37.5, the mean of the one-minute means
    assert got[(5, 0, 0, 1, 0)] == 2.5 and got[(5, 0, 1, 0, 0)] == 7
    houses = {(r.window_size, r.slice - T0, r.house_id): r.average_load
              for r in avg.slice_averages(loads, "house", [1, 5]).collect()}
    assert houses == {(1, 0, 0): 20, (1, 0, 1): 7, (1, 60, 0): 60, (1, 240, 0): 0,
                      (5, 0, 0): 32.5, (5, 0, 1): 7}


def _g2_slices(spark):
    points = [(1, 0, 500), (1, 2, 10), (1, 3, 10), (2, 0, 8), (2, 2, 40), (2, 3, 30),
              (2, 22, 4), (3, 2, 20), (4, 0, 100), (4, 1, 50), (4, 2, 70)]
    rows = [(i, T0 + (d - 1) * DAY + h * 3600 + 30, float(v), 1, 0, 0, 0)
            for i, (d, h, v) in enumerate(points)]
    loads = load_readings(readings(spark, rows))
    return avg.slice_averages(loads, "plug", [60]), loads


def test_online_forecast_g2(spark):
    slices, _ = _g2_slices(spark)
    got = {(r.slice - T0 - 7200): r.forecast_load
           for r in fc.online_forecast(slices, PLUG_KEY).collect()}

    def at(d, h):
        return (d - 1) * DAY + h * 3600

    assert got == {at(1, 0): 500, at(1, 2): 10, at(1, 3): 10, at(2, 0): 8,
                   at(2, 22): 6, at(4, 0): 60, at(4, 1): 35}


def test_expected_forecast_g2(spark):
    _, loads = _g2_slices(spark)
    split = avg.with_split(loads, 1378245601)
    both = avg.slice_averages(split, "plug", [60], by=("split",))
    latest = avg.latest_slice(loads.filter(F.col("timestamp") >= 1378245601), [60])
    got = {(r.slice - T0): r.forecast_load
           for r in fc.expected_forecast(both, PLUG_KEY, latest).collect()}
    assert got == {3 * DAY + 7200: 60}


def test_anomalies_g3(spark):
    values = [100, 0, 120, 80, 100, 125, 200]
    rows = [(60, T0 + i * 3600, 0, 0, 0, float(v)) for i, v in enumerate(values)]
    slices = spark.createDataFrame(
        rows, "window_size int, slice bigint, house_id int, household_id int, plug_id int, "
              "average_load double")
    got = sorted((r.timestamp - T0) // 3600 * 1000 + ["MAX", "AVG", "MIN"].index(r.anomaly_type)
                 for r in an.alerts(slices, "plug").collect())
    # slice index * 1000 + check (0 MAX, 1 AVG, 2 MIN)
    assert got == [2000, 2001, 3002, 5001, 6000, 6001]
    first = an.running_stats(slices, PLUG_KEY).orderBy("slice").first()
    assert first.base_count == 0 and first.base_min is None and first.base_avg is None
    houses = an.alerts(slices.drop("household_id", "plug_id"), "house").collect()
    assert {r.type for r in houses} == {"HOUSE_ANOMALY"}
    assert all(r.household_id is None and r.plug_id is None for r in houses)


def test_threshold_ties_keep_the_difference_form(spark):
    # 1.2 * 0.1 is 0.12000000000000001 but 0.12 - 0.1 >= 0.1 * 20 / 100 holds in doubles
    rows = [(1, T0, 0, 0, 0, 0.1), (1, T0 + 60, 0, 0, 0, 0.12)]
    slices = spark.createDataFrame(
        rows, "window_size int, slice bigint, house_id int, household_id int, plug_id int, "
              "average_load double")
    fired = {r.anomaly_type for r in an.alerts(slices, "plug", scale=None).collect()}
    assert fired == ({"MAX", "AVG"} if 0.12 - 0.1 >= 0.1 * 20 / 100 else set())


def test_house_is_sum_of_plugs_property(spark):
    rows = [(i, T0 + (i * 37) % 7200, float(i % 11) - 2.0, 1, i % 3, i % 2, i % 4)
            for i in range(400)] + [(999, T0 + 5, None, 1, 0, 0, 0)]
    loads = load_readings(readings(spark, rows))
    plugs = avg.slice_averages(loads, "plug")
    houses = avg.slice_averages(loads, "house")
    summed = plugs.groupBy("window_size", "slice", *HOUSE_KEY).agg(F.sum("average_load").alias("s"))
    joined = houses.join(summed, ["window_size", "slice", *HOUSE_KEY])
    assert joined.count() == houses.count()
    assert joined.filter(F.abs(F.col("s") - F.col("average_load")) > 1e-6).count() == 0


def test_partitioning_does_not_change_averages(spark):
    rows = [(i, T0 + (i * 7919) % 86400, (i * 0.001) % 3.7, 1, i % 5, 0, i % 3) for i in range(3000)]
    loads = load_readings(readings(spark, rows))
    one = {tuple(r) for r in avg.slice_averages(loads.coalesce(1), "house").collect()}
    many = {tuple(r) for r in avg.slice_averages(loads.repartition(7), "house").collect()}
    assert one == many
