"""The JSON object test: only complete objects parse, each row is parsed once."""

from __future__ import annotations

from pyspark.sql import functions as F

from wattflow.functions.json_payloads import object_rows, parsed_rows


def test_only_complete_objects_parse(spark):
    # Made-up payload texts covering objects and the shapes that are not objects.
    texts = [
        ("object", '{"a": 1}'),
        ("blank_first", ' \t\n{"a": 2}\n'),
        ("empty_object", "{}"),
        ("repeated_field", '{"a": 1, "a": 2}'),
        ("array", '[{"a": 1}]'),
        ("number", "42"),
        ("string", '"{\\"a\\": 1}"'),
        ("truncated", '{"a": 1'),
        ("trailing_text", '{"a": 1} x'),
        ("empty", ""),
        ("null_text", None),
    ]
    df = spark.createDataFrame(texts, "name string, payload string")
    got = {r["name"]: r["ok"] for r in
           parsed_rows(df, ("name",)).select("name", F.col("_v").isNotNull().alias("ok")).collect()}
    assert {k for k, ok in got.items() if ok} == {"object", "blank_first", "empty_object", "repeated_field"}


def test_object_rows_keeps_columns_and_parses_once(spark):
    df = spark.createDataFrame([(1, '{"v": 5}'), (2, "nope"), (3, '{"v": "x"}')],
                               "k int, payload string")
    rows = object_rows(df, ("k",))
    got = sorted((r["k"], r["v"]) for r in
                 rows.select("k", F.try_variant_get("_v", "$.v", "int").alias("v")).collect())
    assert got == [(1, 5), (3, None)]
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert plan.count("parseJson") == 1
