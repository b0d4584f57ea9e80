"""Alert channels keep every text; alert displays take any number and time."""

from __future__ import annotations

import collections

from pyspark.sql import functions as F

from wattflow.functions.alert_text import display_number
from wattflow.plans import alerts
from wattflow.schemas import ALERT_MESSAGES

# Made up for the test: texts and channel names that files and folders may alter.
PAYLOADS = ["", " ", '{"a": 1}', '{"a":\n1}\r\n', '  {"cut', "é𝄞\x00", "{}", "{}"]
CHANNELS = ["anomaly:plug", "Anomaly:Plug", "007", "7", "", "a/b=c%20", "..", "__HIVE_DEFAULT_PARTITION__", "x" * 400, "a b", "a:b"]


def _receive(spark, folder, rows):
    df = spark.createDataFrame([(c, p, None) for c, p in rows], ALERT_MESSAGES)
    df.coalesce(1).write.mode("append").parquet(f"{folder}/alert_messages.parquet")


def test_every_text_and_channel_comes_back(spark, tmp_path):
    folder, out = f"{tmp_path}/in", f"{tmp_path}/out"
    first, later = [(c, p) for c in CHANNELS for p in PAYLOADS], [("anomaly:plug", "{}"), ("new", "")]
    _receive(spark, folder, first)
    got = alerts.alert_channel_files(spark, folder, out).collect()
    assert collections.Counter(map(tuple, got)) == collections.Counter(first)
    _receive(spark, folder, later)                                   # goes on where it stopped
    got = alerts.alert_channel_files(spark, folder, out)
    assert collections.Counter(map(tuple, got.collect())) == collections.Counter(first + later)
    folders = got.select("channel", F.regexp_extract(F.input_file_name(), "channel_folder=([^/]*)/", 1).alias("f")).distinct()
    assert folders.count() == folders.select("f").distinct().count() == len(CHANNELS) + 1


def test_numbers_of_any_size_are_shown(spark):
    shown = {1e40: "1" + "0" * 40, -1e40: "-1" + "0" * 40, 9.3e18: "9300000000000000000", 2.0**53: "9007199254740992",
             1e-300: "0.00", 3.0: "3", -2.5: "-2.50", None: "N/A"}
    rows = spark.createDataFrame([(x,) for x in shown], "x double").select("x", display_number("x").alias("text"))
    assert {r.x: r.text for r in rows.collect()} == shown


def test_times_of_any_size_are_logged(spark, tmp_path):
    times = {0: "1970-01-01 00:00:00", 1378245600: "2013-09-03 22:00:00", -1: "1969-12-31 23:59:59",
             1378245600000: "+45644-11-28 00:00:00", 2**62: "Unknown"}
    _receive(spark, str(tmp_path), [("c", f'{{"timestamp": {t}, "value": 1e40}}') for t in times])
    got = {r.payload: r.detected for r in alerts.alert_log(spark, str(tmp_path)).collect()}
    assert [got[f'{{"timestamp": {t}, "value": 1e40}}'][:6] for t in times] == [text[:6] for text in times.values()]
    assert alerts.alert_description(spark, str(tmp_path)).filter("value_text = '1" + "0" * 40 + "'").count() == len(times)
