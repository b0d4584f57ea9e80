"""Quality rules whose thresholds follow each language and source.

A document fails the base rules outright when it is too short or mostly
repeats itself.  Beyond that, no fixed cutoffs: per language and source, a
mergeable quantile sketch of each share (symbols, capitals, echoed words)
yields a fence above the upper quartile, and documents above a fence go.

The sketch is a histogram of fixed resolution: ``(language, source, share,
bin) -> count``.  Sketches merge by adding counts, so partial sums shrink a hot
source before the shuffle, and a source with few documents borrows its
language's merged sketch.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattflow.llm.textcols import (NEWLINE, map_text, mix, separator_table, span_hashes,
                                   split_rows, text_bytes, window_hashes, words_of)
from wattflow.llm import textcols
from wattflow.session import checkpointed

REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
# A share may pass the fence by this much, so that a source without any symbols tolerates a few.
SHARES = {"symbol_share": 0.05, "capital_share": 0.10, "echo_share": 0.03}
FENCE = 3.0            # quartile distances above the upper quartile
BINS = 1000            # resolution of the sketch
MIN_GROUP = 200        # documents a source needs for thresholds of its own

_SYMBOLS = separator_table(*((ord(c), ord(c)) for c in "#*$%&|<>"))
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
           "n_capitals", "n_echoes")


def _per_row(flags: np.ndarray, rows: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return total[rows[1:]] - total[rows[:-1]]


def _repeats(hashes: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per item: has its row an equal item elsewhere; has it one before."""
    keys = mix(hashes + (row.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    twice, again = np.zeros(len(keys), dtype=bool), np.zeros(len(keys), dtype=bool)
    again[order[1:][same]] = True
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    return twice, again


def text_counts(column: pa.Array) -> dict[str, np.ndarray]:
    """The counts that the rules use, for each text of a column."""
    words = words_of(column)
    data, rows, first = words.data, words.rows, words.first
    hashes, row = words.hashes(), words.row_of()
    character = (data & 0xC0) != 0x80
    blank = textcols.BLANKS[data]

    lines = split_rows(data, rows, NEWLINE)
    filled = np.concatenate([[0], np.cumsum(~blank)])
    has_word = filled[lines.ends] > filled[lines.starts]
    line_row = lines.row_of()[has_word]
    line_hash = lines.hashes()[has_word]
    _, again = _repeats(line_hash, line_row)

    grams, starts = window_hashes(hashes, first, REPEAT_WINDOW)
    twice, _ = _repeats(grams, row[starts])
    cover = np.zeros(len(hashes) + 1, dtype=np.int64)
    np.add.at(cover, starts[twice], 1)
    np.add.at(cover, starts[twice] + REPEAT_WINDOW, -1)
    covered = np.cumsum(cover[:-1]) > 0

    capital = (data >= 65) & (data <= 90)
    capital[1:] |= (data[:-1] == 0xC3) & (data[1:] <= 0x9E) & ~character[1:]
    echo = np.zeros(len(hashes), dtype=bool)
    echo[1:] = (hashes[1:] == hashes[:-1]) & (row[1:] == row[:-1])
    return {
        "n_words": words.counts.astype(np.int64),
        "word_chars": _per_row(character & ~blank, rows),
        "n_symbols": _per_row(_SYMBOLS[data], rows),
        "n_dup_lines": np.bincount(line_row[again], minlength=words.n_rows).astype(np.int64),
        "n_repeat_words": _per_row(covered, first),
        "n_capitals": _per_row(capital, rows),
        "n_echoes": _per_row(echo, first),
    }


def measure(docs: DataFrame, keep: tuple[str, ...] = ("doc_id", "lang", "source")) -> DataFrame:
    """Columns ``keep`` of each document with the counts of its whole text."""
    fields = [docs.schema[c] for c in keep]
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in fields]
                       + [f"_{c} bigint" for c in _COUNTS])

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        counts = text_counts(batch.column("text"))
        return pa.RecordBatch.from_arrays(
            [batch.column(c) for c in keep] + [pa.array(counts[c]) for c in _COUNTS],
            names=[*keep, *(f"_{c}" for c in _COUNTS)])

    columns = dict.fromkeys([*keep, "text"])
    counted = map_text(docs.select(*columns), run, schema)
    size = F.greatest(F.col("_n_words"), F.lit(1))
    return counted.withColumns({
        "_symbol_share": F.least(F.col("_n_symbols") / size, F.lit(1.0)),
        "_capital_share": F.col("_n_capitals") / F.greatest("_word_chars", F.lit(1)),
        "_echo_share": F.col("_n_echoes") / size,
        "_base_failed": (F.col("_n_words") < MIN_WORDS)
        | (100 * F.col("_n_repeat_words") > MAX_REPEAT_PERCENT * F.col("_n_words")),
    })


def _quartiles(sketch: DataFrame, keys: list[str]) -> DataFrame:
    """Lower and upper quartile of each share from histogram counts."""
    group = Window.partitionBy(*keys, "share")
    ranked = (sketch.withColumn("total", F.sum("n").over(group))
              .withColumn("upto", F.sum("n").over(group.orderBy("bin"))))

    def at(q: float):
        return F.min(F.when(F.col("upto") >= q * F.col("total"), F.col("bin"))) / F.lit(float(BINS))

    return (ranked.groupBy(*keys, "share")
            .agg(at(0.25).alias("q1"), at(0.75).alias("q3"), F.max("total").alias("total")))


def thresholds(measured: DataFrame, fence: float = FENCE, min_group: int = MIN_GROUP) -> DataFrame:
    """One row per language and source with the largest accepted value of each share.

    Documents that fail the base rules do not shape the thresholds.  Null
    languages and sources form groups of their own.
    """
    sketch = (measured.filter(~F.col("_base_failed"))
              .select("lang", "source", F.explode(F.create_map(*[
                  x for c in SHARES for x in (F.lit(c), F.col(f"_{c}"))])).alias("share", "value"))
              .groupBy("lang", "source", "share", F.round(F.col("value") * BINS).cast("int").alias("bin"))
              .agg(F.count(F.lit(1)).alias("n")))
    own = _quartiles(sketch, ["lang", "source"])
    merged = _quartiles(sketch.groupBy("lang", "share", "bin").agg(F.sum("n").alias("n")), ["lang"])
    o, m = own.alias("o"), merged.alias("m")
    both = o.join(m, F.col("o.lang").eqNullSafe(F.col("m.lang")) & (F.col("o.share") == F.col("m.share")))
    q1, q3 = (F.when(F.col("o.total") >= min_group, F.col(f"o.{q}")).otherwise(F.col(f"m.{q}"))
              for q in ("q1", "q3"))
    margin = F.create_map(*[F.lit(x) for pair in SHARES.items() for x in pair])[F.col("o.share")]
    return (both.select(F.col("o.lang").alias("lang"), F.col("o.source").alias("source"),
                        F.col("o.share").alias("share"), (q3 + fence * (q3 - q1) + margin).alias("limit"))
            .groupBy("lang", "source").pivot("share", list(SHARES)).agg(F.max("limit")))


def judge_quality(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Judge every document: ``keep`` columns, counts, ``base_failed`` and ``kept``.

    ``docs`` needs ``text``, ``lang`` and ``source``; further columns are not
    touched.  Null and empty texts have no words and fail the base rules.
    Repeated rows are judged alike.  An empty table gives no rows.
    """
    limits = checkpointed(thresholds(measure(docs, ("lang", "source"))))
    d = measure(docs, tuple(dict.fromkeys([*keep, "lang", "source"]))).alias("d")
    t = limits.alias("t")
    joined = d.join(t, F.col("d.lang").eqNullSafe(F.col("t.lang"))
                    & F.col("d.source").eqNullSafe(F.col("t.source")), "left")
    fits = F.lit(True)
    for share in SHARES:
        fits = fits & F.coalesce(F.col(f"d._{share}") <= F.col(f"t.{share}"), F.lit(True))
    return joined.select(
        *[F.col(f"d.`{c}`").alias(c) for c in keep],
        *[F.col(f"d._{c}").alias(c) for c in _COUNTS],
        F.col("d._base_failed").alias("base_failed"),
        (~F.col("d._base_failed") & fits).alias("kept"))
