"""Jobs run as a whole: the four-day data set, expected forecasts, number texts, chosen checks."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.conftest import data_folder
from wattflow.functions.alert_text import display_number
from wattflow.functions.messages import decode_readings, encode_readings
from wattflow.plans import forecasts, prepare
from wattflow.sources import reading_lines as rl
from wattflow.sources.tables import read_table


def test_data_set_has_three_history_days_and_one_test_day(spark):
    folder = data_folder("sf0.001")
    made = prepare.prepare_test_dataset(spark, folder)
    day = F.floor((F.col("timestamp") - (prepare.DAY_END + 1)) / 86400)
    days = {(r.part, r.day) for r in made.select("part", day.alias("day")).distinct().collect()}
    assert days == {("history", -1), ("history", 0), ("history", 1), ("test", 2)}
    good = rl.parse_lines(read_table(spark, folder, "reading_lines")).filter("ok")
    tested = made.filter("part = 'test'")
    assert good.select("id").exceptAll(tested.select("id")).isEmpty()


def test_expected_forecasts_aggregate_the_readings_once(spark):
    folder = data_folder("sf0.001")
    plan = forecasts.plug_forecast_expected(spark, folder)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("AS minute") == 1


def test_display_numbers_round_their_decimal_text(spark):
    shown = {27.755: "27.76", -1.005: "-1.01", 0.005: "0.01", 3.0: "3", 2.5: "2.50", 12345678.125: "12345678.13"}
    rows = spark.createDataFrame([(x,) for x in shown], "x double").select("x", display_number("x").alias("text"))
    assert {r.x: r.text for r in rows.collect()} == shown


def test_encoded_readings_decode_to_the_same_rows(spark):
    readings = spark.createDataFrame([(1, 10, 0.0005, 1, 2, 3, 4), (2, 11, 1e9, 1, 2, 3, 4), (3, 12, 7.25, 1, 2, 3, 4)],
                                     "id bigint, timestamp bigint, value double, property int, plug_id int, "
                                     "household_id int, house_id int")
    sent = encode_readings(readings)
    assert not sent.filter(F.get_json_object("payload", "$.value").rlike("[eE]")).count()
    back = decode_readings(sent.withColumn("seq", F.col("id"))).select("id", "value")
    assert sorted(map(tuple, back.collect())) == [(1, 0.0005), (2, 1e9), (3, 7.25)]
