"""Message validation, CSV line rules and encode/decode round trips."""

from __future__ import annotations

import json
from decimal import ROUND_HALF_UP, Decimal

from wattflow.functions import messages as msg
from wattflow.functions.alert_json import decode_alerts, encode_alerts
from wattflow.schemas import READINGS
from wattflow.sources import reading_lines as rl

VALID = {"id": 1, "timestamp": 1377986401, "value": "10.5", "property": "1",
         "plug_id": 0, "household_id": 0, "house_id": 0}


def _msg(spark, payloads):
    return spark.createDataFrame(list(enumerate(payloads)), "seq bigint, payload string")


def _with(**changes):
    body = dict(VALID)
    for k, v in changes.items():
        if v is None:
            body.pop(k, None)
        else:
            body[k] = v
    return json.dumps(body)


def test_message_validation_g5(spark):
    cases = {
        "valid": (json.dumps(VALID), "load"),
        "unquoted": (_with(value=10.5, property=1), "load"),
        "quoted plug": (_with(plug_id="0"), "load"),
        "extra field": (_with(extra="x" * 3000), "load"),
        "work reading": (json.dumps({"property": "0"}), "other"),
        "decimal property": (_with(property="1.0"), "other"),
        "quoted id": (_with(id="1"), "bad_id"),
        "quoted timestamp": (_with(timestamp="1377986401"), "bad_timestamp"),
        "fractional plug": (_with(plug_id=1.5), "bad_plug_id"),
        "bad value": (_with(value="abc"), "bad_value"),
        "nan": (_with(value="NaN"), "bad_value"),
        "infinity": (_with(value="Infinity"), "bad_value"),
        "blank value": (_with(value=" 1.5"), "bad_value"),
        "missing house": (_with(house_id=None), "bad_house_id"),
        "missing property": (_with(property=None), "bad_property"),
        "truncated": (json.dumps(VALID)[:40], "not_json"),
        "array": ("[1, 2]", "not_json"),
        "white space": ("  " + json.dumps(VALID) + "\n", "load"),
    }
    df = _msg(spark, [p for p, _ in cases.values()])
    got = {r.seq: r.status for r in msg.classify_messages(df).collect()}
    for i, (name, (_, want)) in enumerate(cases.items()):
        assert got[i] == want, name
    assert msg.decode_readings(df).count() == 5
    assert msg.rejected_messages(df).count() == len(cases) - 7


def test_reading_line_rules(spark):
    lines = ["1,100,5,1,0,0,0", "2,100,1.25,0,1,2,3\r", "3,100,1.5,1,0,0", "4,100,1.5,1,0,0,0,9",
             "5,100.0,1.5,1,0,0,0", "6,100,n/a,1,0,0,0", "", "x,100,1,1,0,0,0", "7,100,1,1,0,0,1.5",
             "8,100,1,z,0,0,0", " 9,100,1,1,0,0,0", "10,100,1e400,1,0,0,0"]
    df = spark.createDataFrame([("f.csv", i + 1, s) for i, s in enumerate(lines)],
                               "file_name string, line_no bigint, line string")
    got = {r.line_no: (r.ok, r.reason, r.value) for r in rl.parse_lines(df).collect()}
    assert got[1] == (True, None, 5.0) and got[2] == (True, None, 1.25)
    assert [got[i][1] for i in range(3, 13)] == [
        "field_count", "field_count", "bad_timestamp", "bad_value", "field_count", "bad_id",
        "bad_hierarchy", "bad_property", "bad_id", "bad_value"]


def test_strict_load_fails_on_a_bad_line(spark):
    import pytest
    df = spark.createDataFrame([("a.csv", 1, "1,100,5,1,0,0,0"), ("a.csv", 2, "2,100")],
                               "file_name string, line_no bigint, line string")
    with pytest.raises(Exception, match="a.csv:2"):
        rl.strict_readings(df).collect()


def test_strict_check_names_the_first_bad_line(spark):
    import pytest
    lines = [("b.csv", 1, "1,100,5,1,0,0,0"), ("b.csv", 7, ""), ("a.csv", 9, "2,100,n/a,1,0,0,0"),
             ("a.csv", 3, "3,100,5,1,0,0"), ("a.csv", 1, "4,100,5,1,0,0,0")]
    df = spark.createDataFrame(lines, "file_name string, line_no bigint, line string").repartition(3)
    with pytest.raises(rl.MalformedLineError, match=r"a\.csv:3 \(field_count\)"):
        rl.check_lines(df)
    rl.check_lines(df.filter("line_no IN (1)"))


def test_csv_lines_three_decimals(spark):
    df = spark.createDataFrame([(1, 10, 5.0, 1, 0, 0, 0), (2, 11, -0.25, 0, 1, 1, 1),
                                (3, 12, 1.0005, 1, 0, 0, 0), (4, 13, None, 1, 0, 0, 0),
                                (5, 14, 0.00049999999999, 1, 0, 0, 0),
                                (6, 15, -2.0004999999999, 1, 0, 0, 0),
                                (7, 16, 123456789.0125, 1, 0, 0, 0),
                                (8, 17, -0.0004, 1, 0, 0, 0)], READINGS)
    got = {r.id: r.line for r in rl.readings_csv_lines(df).collect()}
    assert got == {1: "1,10,5.000,1,0,0,0", 2: "2,11,-0.250,0,1,1,1",
                   3: "3,12,1.001,1,0,0,0", 4: "4,13,,1,0,0,0",
                   5: "5,14,0.000,1,0,0,0", 6: "6,15,-2.000,1,0,0,0",
                   7: "7,16,123456789.013,1,0,0,0", 8: "8,17,0.000,1,0,0,0"}


def test_readings_round_trip_through_messages(spark):
    rows = [(1, 100, 1.5, 1, 0, 1, 2), (2, 101, 0.1 + 0.2, 1, 3, 0, 1), (3, 102, 7.0, 0, 0, 0, 0),
            (4, 103, None, 1, 0, 0, 0), (5, 104, 1e-7, 1, 0, 0, 0)]
    df = spark.createDataFrame(rows, READINGS)
    encoded = msg.encode_readings(df).withColumnRenamed("id", "seq")
    back = {r.seq: (r.id, r.timestamp, r.value, r.plug_id, r.household_id, r.house_id)
            for r in msg.decode_readings(encoded).collect()}
    assert back == {r[0]: (r[0], r[1], r[2], r[4], r[5], r[6]) for r in rows if r[3] == 1 and r[2] is not None}


def test_alerts_round_trip(spark):
    rows = [("PLUG_ANOMALY", "MAX", 5, 1377986400, 1, 2, 3, 1.5, 0.1 + 0.2, 0.0, 1e21, 20),
            ("HOUSE_ANOMALY", "AVG", 60, 1377990000, 4, None, None, 2.0, 1.0, 0.5, 1.5, 20)]
    schema = ("type string, anomaly_type string, window_size int, timestamp bigint, house_id int, "
              "household_id int, plug_id int, value double, avg double, min double, max double, "
              "threshold_percent int")
    alerts = spark.createDataFrame(rows, schema)
    encoded = encode_alerts(alerts)
    payloads = [json.loads(r.payload) for r in encoded.collect()]
    assert list(payloads[0]) == ["type", "anomalyType", "windowSize", "timestamp", "houseId",
                                 "householdId", "plugId", "value", "avg", "min", "max",
                                 "anomalyThresholdPercent"]
    assert payloads[1]["householdId"] is None and "plugId" in payloads[1]
    back = decode_alerts(encoded, keep=()).collect()
    assert sorted(map(tuple, back), key=repr) == sorted(rows, key=repr)


def test_csv_files_round_trip(spark, tmp_path):
    rows = [(1, 100, 5.0, 1, 0, 0, 0), (2, 101, -0.25, 0, 1, 2, 3), (3, 102, 1.2345, 1, 4, 5, 6),
            (3, 102, 1.2345, 1, 4, 5, 6)]
    df = spark.createDataFrame(rows, READINGS)
    path = str(tmp_path / "csv")
    rl.write_reading_csv(df, path)
    back = sorted(map(tuple, rl.read_reading_files(spark, path).collect()))
    def half_up(v):
        return float(Decimal(repr(v)).quantize(Decimal("0.001"), rounding=ROUND_HALF_UP))

    assert back == sorted((i, t, half_up(v), p, a, b, c) for i, t, v, p, a, b, c in rows)


def test_csv_files_strict_failure_names_the_file(spark, tmp_path):
    import pytest
    folder = tmp_path / "bad"
    folder.mkdir()
    (folder / "house-7.csv").write_text("1,100,5.000,1,0,0,0\n2,100,n/a,1,0,0,0\n")
    with pytest.raises(Exception, match="house-7.csv"):
        rl.read_reading_files(spark, str(folder)).collect()
