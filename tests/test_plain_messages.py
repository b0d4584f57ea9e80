"""Flat messages are read without a VARIANT, with the same result as through one."""

from __future__ import annotations

from pyspark.sql import functions as F

from wattflow.functions.messages import classify_messages, plain_fields

# Messages made up for the test, as are the values put into them.
FIELDS = {"id": "1", "timestamp": "2", "value": '"1.5"', "property": '"1"', "plug_id": "0", "household_id": '"3"', "house_id": "7"}
VALUES = ["1", '"1"', "1.0", '"1.0"', "1e2", "null", "true", "NaN", '"NaN"', "[1]", '""', '" 1"', '"99999999999999999999"',
          "3000000000", "01", '"+1"', ".5", '"5."', '"1E400"', '"\\u0031"', "'1'", "0.1234567890123456789", "-1"]


def _payload(fields) -> str:
    return "{" + ",".join(f'"{name}":{value}' for name, value in fields) + "}"


def test_flat_messages_need_no_variant(spark):
    rows = [(0, _payload(FIELDS.items())), (1, _payload([*FIELDS.items(), ("note", '"}"')])), (2, "no json"), (3, None)]
    found = plain_fields(spark.createDataFrame(rows, "seq bigint, payload string"), ("seq",)).orderBy("seq").collect()
    assert tuple(found[0]._plain) == (1, 1, 2, 1.5, 0, 3, 7)
    assert [row._plain for row in found[1:]] == [None] * 3


def test_flat_messages_are_classified_as_through_a_variant(spark):
    cases = [list(FIELDS.items())]
    for name in FIELDS:
        cases.append([(k, v) for k, v in FIELDS.items() if k != name])
        for value in VALUES:
            cases += [[(k, value if k == name else v) for k, v in FIELDS.items()], [*FIELDS.items(), (name, value)]]
    # A closing bracket inside a text keeps a message from being read as a flat one.
    rows = [(i, kind, _payload(case + extra)) for i, case in enumerate(cases)
            for kind, extra in (("flat", []), ("other", [("note", '"}"')]))]
    found = classify_messages(spark.createDataFrame(rows, "seq bigint, kind string, payload string"), ("seq", "kind", "payload"))
    results = {kind: sorted(map(tuple, found.filter(F.col("kind") == kind).drop("kind", "payload").collect()), key=repr)
               for kind in ("flat", "other")}
    assert len(results["flat"]) == len(cases)
    assert results["flat"] == results["other"]
