"""Merkle fingerprints: equality by the root, likeness and place of edits."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from wattflow.llm.fingerprints import edited_paragraphs, fingerprint, likeness, same_text

LINES = [f"Line {i} speaks of item {i * 7} and of {i * i} more. It ends here." for i in range(12)]
TEXT = "\n".join(LINES[:5]) + "\n\n" + "\n".join(LINES[5:])


def pairs(spark, rows):
    df = spark.createDataFrame(rows, "name string, a string, b string").select(
        "name", fingerprint("a").alias("a"), fingerprint("b").alias("b"))
    return {r["name"]: r for r in df.select("name", "a", "b", same_text("a", "b").alias("same"), likeness("a", "b").alias("like"),
                                            edited_paragraphs("a", "b").alias("at")).collect()}


def test_any_change_of_a_character_changes_the_root(spark):
    changes = [TEXT, TEXT + "\n", TEXT.replace("\n\n", "\n"), TEXT.replace(" ", "  ", 1), TEXT.lower(), "", " ", "\n", "\n\n", None,
               "x" * 100_000, "x" * 100_001, "é", "é", "𝄞", "a\r\nb", "a\nb"]
    rows = spark.createDataFrame([(t,) for t in changes * 2], "text string").select("text", fingerprint("text").alias("f"))
    found = {}
    for r in rows.collect():
        found.setdefault(r.f.split(":")[0], set()).add(r.text or "")
    assert all(len(texts) == 1 for texts in found.values()) and len(found) == len({t or "" for t in changes})


def test_root_is_taken_over_the_branches(spark):
    text = "One. Two.\nThree.\n\nFour."

    def digest(parts):
        return hashlib.md5("".join(parts).encode()).hexdigest()

    tree = [[["One. ", "Two.\n"], ["Three.\n\n"]], [["Four."]]]
    leaves = [[[digest([p]) for p in paragraph] for paragraph in section] for section in tree]
    root = digest(digest(digest(p) for p in section) for section in leaves)
    written = "/".join(".".join("".join(d[:6] for d in p) for p in section) for section in leaves)
    assert spark.range(1).select(fingerprint(F.lit(text))).first()[0] == f"{root}:{written}"


def test_edits_are_located_and_weighed(spark):
    new = "Something new stands in this place."
    rows = [("same", TEXT, TEXT), ("empty", "", None), ("other", TEXT, "\n".join(f"Nothing {i} alike {i}!" for i in range(9))),
            ("changed", TEXT, TEXT.replace(LINES[3], new)), ("inserted", TEXT, TEXT.replace(LINES[3], new + "\n" + LINES[3])),
            ("removed", TEXT, TEXT.replace(LINES[3] + "\n", "")), ("moved", TEXT, "\n".join(LINES[6:] + LINES[:6])),
            ("tail", TEXT, TEXT[:len(TEXT) * 3 // 4] + "x" * (len(TEXT) // 4)), ("repeats", "la la.\n" * 40, "la la.\n" * 30 + "So. " * 10),
            ("gone", TEXT, "")]
    found = pairs(spark, rows)
    assert found["same"].like == found["empty"].like == 1 and found["same"].at is None and found["same"].same
    assert found["other"].like < 0.05 and found["gone"].like == 0 and not found["other"].same
    assert found["changed"].like > 0.85 and tuple(found["changed"].at) == (4, 4)
    assert found["inserted"].like > 0.9 and tuple(found["inserted"].at) == (4, 3)
    assert found["removed"].like > 0.85 and tuple(found["removed"].at) == (4, 4)
    assert found["moved"].like > 0.8
    assert 0.65 < found["tail"].like < 0.85
    assert 0.7 < found["repeats"].like < 0.8


def test_runs_without_python_and_on_no_rows(spark):
    df = spark.createDataFrame([], "text string, fingerprint string").select(fingerprint("text").alias("f"))
    assert df.collect() == []
    plan = df._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
