"""Sums beyond the BIGINT range, empty stores, and text around valid payloads and lines."""

from __future__ import annotations

from pyspark.sql import functions as F

from wattflow.functions.json_payloads import parsed_object
from wattflow.functions.messages import decode_readings
from wattflow.operators.anomalies import running_stats
from wattflow.operators.averages import plug_slice_averages
from wattflow.schemas import PLUG_AVERAGE
from wattflow.sources.reading_lines import parse_lines
from wattflow.sources.stores import insert_if_absent, read_store

AVERAGE = "window_size int, timestamp timestamp, house_id int, household_id int, plug_id int, average_load double"


def test_slice_sums_pass_ten_billion_watts(spark):
    loads = spark.range(5000).select(F.col("id").alias("timestamp"), F.lit(1e7 + 0.25).alias("value"),
                                     *[F.lit(0).alias(c) for c in ("house_id", "household_id", "plug_id")])
    rows = plug_slice_averages(loads, (120,)).collect()
    assert [(r.average_load, r.n) for r in rows] == [(1e7 + 0.25, 5000)]


def test_baseline_over_two_million_slices(spark):
    slices = spark.range(2_000_000).select(F.lit(1).alias("window_size"), (F.col("id") * 60).alias("slice"),
                                           F.lit(0).alias("house_id"), F.lit(10_000.0).alias("average_load"))
    top = running_stats(slices, ["house_id"]).agg(F.max("base_avg"), F.max("base_count")).first()
    assert tuple(top) == (10_000.0, 1_999_999)


def test_store_survives_an_empty_first_write(spark, tmp_path):
    path, key = str(tmp_path / "store"), ["window_size", "timestamp", "house_id", "household_id", "plug_id"]
    row = spark.sql("select 1, timestamp'2013-09-01 00:00:00', 1, 2, 3, 4.5D").toDF(*[c.split()[0] for c in AVERAGE.split(", ")])
    insert_if_absent(spark.createDataFrame([], AVERAGE), path, key, "average_load")
    assert read_store(spark, path, PLUG_AVERAGE).count() == 0
    insert_if_absent(row, path, key, "average_load")
    stored = read_store(spark, path, PLUG_AVERAGE)
    assert stored.columns == row.columns
    assert stored.collect() == row.collect()


def test_only_a_single_object_is_a_payload(spark):
    # Made up for the test: payloads that are cut, joined or followed by text.
    cases = {'{"a": 1}': True, ' {"a": 1}\n': True, '{"a": 1} {"a": 2}': False, '{"a": 1}, {"a": 2}': False,
             '{"a": 1} x}': False, '[{"a": 1}]': False, '{"a": 1': False}
    df = spark.createDataFrame([(k,) for k in cases], "payload string")
    got = df.select("payload", parsed_object("payload").isNotNull().alias("ok")).collect()
    assert {r.payload: r.ok for r in got} == cases


def test_numbers_end_where_the_text_ends(spark):
    # Made up for the test.
    body = '{"id": 1, "timestamp": 2, "value": "%s", "property": "1", "plug_id": 0, "household_id": 0, "house_id": 0}'
    df = spark.createDataFrame([(1, body % "1.5"), (2, body % "1.5\\n")], "seq long, payload string")
    assert [r.seq for r in decode_readings(df).collect()] == [1]


def test_a_line_may_end_in_one_carriage_return(spark):
    line = "1,2,3.5,1,0,0,0"
    df = spark.createDataFrame([("f", 1, line + "\r"), ("f", 2, line + "\r\r"), ("f", 3, line + "\n")],
                               "file_name string, line_no long, line string")
    assert {r.line_no: r.ok for r in parse_lines(df).collect()} == {1: True, 2: False, 3: False}
