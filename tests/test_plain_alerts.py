"""Alerts in the form they are published in are read without a VARIANT, with the same result as through one."""

from __future__ import annotations

from wattflow.functions.alert_json import alert_fields, decode_alerts, plain_alerts
from wattflow.functions.json_payloads import object_rows

# Alerts made up for the test, as are the values put into them.
FIELDS = {"type": '"HOUSE_ANOMALY"', "anomalyType": '"MAX"', "windowSize": "5", "timestamp": "1378000000", "houseId": "7",
          "householdId": "null", "plugId": "null", "value": "1.5E-5", "avg": "2", "min": "0.1234567890123456789", "max": "-3.25",
          "anomalyThresholdPercent": "20"}
VALUES = ["1", '"1"', "1.0", '"1.0"', "1e2", "null", "true", '"true"', "NaN", '"NaN"', "[1]", '["a"]', '""', '" a"', '"a b"', '"}"',
          '{"a":1}', "99999999999999999999", "3000000000", "01", '"\\u0031"', "'a'", '"1E400"']


def _payload(fields) -> str:
    return "{" + ",".join(f'"{name}":{value}' for name, value in fields) + "}"


def test_published_alerts_need_no_variant(spark):
    rows = [(0, _payload(FIELDS.items())), (1, _payload([*FIELDS.items(), ("note", '"}"')])), (2, "no json"), (3, None)]
    found = plain_alerts(spark.createDataFrame(rows, "n bigint, payload string"), ("n",)).orderBy("n").collect()
    assert tuple(found[0]._plain)[:7] == ("HOUSE_ANOMALY", "MAX", 5, 1378000000, 7, None, None)
    assert [row._plain for row in found[1:]] == [None] * 3


def test_alerts_are_decoded_as_through_a_variant(spark):
    cases = [_payload(FIELDS.items()), "{}", "[]", "no json", _payload(FIELDS.items())[:-1], _payload(FIELDS.items()) + " {}", None]
    for name in FIELDS:
        cases.append(_payload((k, v) for k, v in FIELDS.items() if k != name))
        for value in VALUES:
            cases += [_payload((k, value if k == name else v) for k, v in FIELDS.items()), _payload([*FIELDS.items(), (name, value)])]
    received = spark.createDataFrame(list(enumerate(cases)), "n bigint, payload string")
    through_variant = object_rows(received, ("n",)).select("n", *alert_fields("_v"))
    found, wanted = (sorted(map(tuple, df.collect())) for df in (decode_alerts(received, ("n",)), through_variant))
    assert len(found) > len(cases) / 2
    assert list(map(repr, found)) == list(map(repr, wanted))
