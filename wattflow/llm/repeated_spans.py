"""Remove word spans that repeat earlier text, with a compacted De Bruijn graph.

The edges of the graph are windows of consecutive words (20 by default).  Few of
them repeat, and those that do mostly follow each other without branching, so
single edges are never shuffled:

1. Every window is filed under its anchor, the word k-mer with the smallest
   hash in it.  Neighbouring windows share an anchor; such a run of edges is one
   compacted path.  Equal windows have equal anchors wherever they stand.
2. Paths whose anchor occurs once in the corpus cannot repeat and are dropped.
   Spark groups the others and keeps the first source coordinate of each, its
   ``(document, start)``.  A path that starts earlier elsewhere repeats whole.
3. Where different paths share an anchor the graph branches (a copied passage
   begins or ends there).  Only there are single edges read back from their
   source coordinates and compared.
4. Each document drops the words under repeated paths and edges.

Partial aggregation shrinks hot passages before the shuffle, and no group of
occurrences is ever gathered.  Paths are compared by 96 bits of hash.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattflow.llm.textcols import Words, list_values, map_text, mix, span_hashes, words_of
from wattflow.session import checkpointed

WINDOW_WORDS = 20
ANCHOR_WORDS = 6


def _smallest_ahead(values: np.ndarray, width: int) -> np.ndarray:
    """Position of the first smallest of ``width`` values from each position on."""
    places, span = np.arange(len(values)), 1
    best = values.copy()
    while span < width:
        step = min(span, width - span)
        left, right = best[:-step], best[step:]
        keep = left <= right
        best[:-step], places[:-step] = np.where(keep, left, right), np.where(keep, places[:-step], places[step:])
        span += step
    return places


def paths_of(words: Words, size: int = WINDOW_WORDS, anchor: int = ANCHOR_WORDS):
    """Compacted paths of some rows: ``(anchor, path, start, stop, again)``.

    ``start`` and ``stop`` bound the first words of the path's windows (as indexes into
    ``words``); ``again`` marks paths that occur earlier in the same row.
    """
    hashes, first = words.hashes(), words.first
    ends = np.repeat(first[1:], words.counts)
    windows = np.flatnonzero(np.arange(len(hashes)) + size <= ends)
    if not len(windows):
        empty = np.zeros(0, np.int64)
        return empty.astype(np.int32), empty, empty, empty, empty.astype(bool)
    at = np.arange(len(hashes) - anchor + 1)
    grams = span_hashes(hashes, at, at + anchor, "word")
    anchors = _smallest_ahead(grams, size - anchor + 1)[windows]
    heads = np.concatenate([[0], np.flatnonzero(anchors[1:] != anchors[:-1]) + 1])
    start, stop = windows[heads], windows[np.append(heads[1:], len(windows)) - 1] + 1
    path = span_hashes(hashes, start, stop + size - 1, "word")
    row = np.searchsorted(first, start, side="right").astype(np.uint64)
    _, earliest = np.unique(mix(path + row * np.uint64(0x9E3779B97F4A7C15)), return_index=True)
    again = np.ones(len(path), dtype=bool)
    again[earliest] = False
    return ((grams[anchors[heads]] >> np.uint64(32)).astype(np.uint32).view(np.int32),
            path.view(np.int64), start, stop, again)


def _place(start: np.ndarray, print_: np.ndarray) -> np.ndarray:
    """Start word and text fingerprint in one number that orders by start."""
    return (start.astype(np.int64) << 32) | print_


def _paths(docs: DataFrame) -> DataFrame:
    """``(anchor, path, doc, place)``, one row per path and document."""
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = words_of(batch.column("text"))
        anchor, path, start, _, again = paths_of(words)
        anchor, path, start = anchor[~again], path[~again], start[~again]
        row = np.searchsorted(words.first, start, side="right") - 1
        print_ = batch.column("print").to_numpy(zero_copy_only=False)
        return pa.RecordBatch.from_arrays(
            [pa.array(anchor), pa.array(path), batch.column("doc").take(pa.array(row)),
             pa.array(_place(start - words.first[row], print_[row]))],
            names=["anchor", "path", "doc", "place"])

    return map_text(docs.select("doc", "print", "text"), run, "anchor int, path bigint, doc bigint, place bigint")


def _edges(requests: DataFrame) -> DataFrame:
    """The single windows of the requested paths: ``(anchor, edge, doc, place)``."""
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = words_of(batch.column("text"))
        anchor, _, start, stop, _ = paths_of(words)
        asked, offsets = list_values(batch.column("starts"))
        wanted = np.isin(start, asked + np.repeat(words.first[:-1], np.diff(offsets)))
        anchor, start, stop = anchor[wanted], start[wanted], stop[wanted]
        length = stop - start
        at = np.repeat(start - np.concatenate([[0], np.cumsum(length)[:-1]]), length) + np.arange(length.sum())
        edge = span_hashes(words.hashes(), at, at + WINDOW_WORDS, "word").view(np.int64)
        row = np.searchsorted(words.first, at, side="right") - 1
        print_ = batch.column("print").to_numpy(zero_copy_only=False)
        return pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(anchor, length)), pa.array(edge), batch.column("doc").take(pa.array(row)),
             pa.array(_place(at - words.first[row], print_[row]))],
            names=["anchor", "edge", "doc", "place"])

    return map_text(requests, run, "anchor int, edge bigint, doc bigint, place bigint")


def _later(found: DataFrame, key: str) -> DataFrame:
    """Occurrences that start after the first one of the same ``key``."""
    first = (found.groupBy("anchor", key).agg(F.min(F.struct("doc", "place")).alias("first"), F.count(F.lit(1)).alias("n"))
             .filter("n > 1").select("anchor", key, F.col("first.doc").alias("first_doc"),
                                     F.shiftright("first.place", 32).alias("first_start")))
    return (found.join(first, ["anchor", key])
            .filter((F.col("doc") > F.col("first_doc"))
                    | ((F.col("doc") == F.col("first_doc")) & (F.shiftright("place", 32) > F.col("first_start"))))
            .select("doc", "place"))


def _by_document(places: DataFrame, name: str) -> DataFrame:
    return (places.groupBy("doc", F.col("place").bitwiseAND(F.lit(0xFFFFFFFF)).alias("print"))
            .agg(F.collect_set(F.shiftright("place", 32).cast("int")).alias(name)))


def drop_repeated_spans(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Per document: ``keep`` columns, ``n_words``, ``n_removed`` and ``kept_text``.

    A word goes if any 20-word window over it starts earlier too, in a document with a
    smaller ``doc_id`` or further up in the same one.  ``kept_text`` joins the other words
    with single blanks.  Windows are judged on the input, so removals do not cascade.
    Null and empty texts have no words.  Rows that share a ``doc_id`` count as one
    document, so identical rows do not remove each other; a null id comes last.
    """
    source = docs.select(*[F.col(f"`{c}`").alias(f"_{i}") for i, c in enumerate(keep)],
                         F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("doc"),
                         F.hash("text").cast("long").bitwiseAND(F.lit(0xFFFFFFFF)).alias("print"), "text")
    every = _paths(source)
    repeated = every.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("anchor")
    paths = checkpointed(every.join(repeated, "anchor"))

    firsts = paths.groupBy("anchor", "path").agg(F.min(F.struct("doc", "place")).alias("first"))
    branching = firsts.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("anchor")
    asked = _by_document(firsts.join(branching, "anchor").select("first.doc", "first.place"), "starts")
    edges = _edges(source.join(asked, ["doc", "print"]))

    marks = (_by_document(_later(paths, "path"), "paths")
             .join(_by_document(_later(edges, "edge"), "edges"), ["doc", "print"], "full"))
    kinds = [docs.schema[c].dataType.simpleString() for c in keep]
    schema = ", ".join([f"_{i} {kind}" for i, kind in enumerate(kinds)]
                       + ["n_words bigint, n_removed bigint, kept_text string"])

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = words_of(batch.column("text"))
        _, _, start, stop, again = paths_of(words)
        def marked(name: str) -> np.ndarray:
            values, offsets = list_values(batch.column(name))
            return values + np.repeat(words.first[:-1], np.diff(offsets))
        gone = again | np.isin(start, marked("paths"))
        single = marked("edges").astype(np.int64)
        cover = np.zeros(len(words.starts) + 1, dtype=np.int64)
        np.add.at(cover, np.concatenate([start[gone], single]), 1)
        np.add.at(cover, np.concatenate([stop[gone] - 1, single]) + WINDOW_WORDS, -1)
        kept = np.cumsum(cover[:-1]) == 0
        texts = []
        for i in range(words.n_rows):
            own = words.data[words.rows[i]:words.rows[i + 1]].tobytes().split()
            texts.append(b" ".join(compress(own, kept[words.first[i]:words.first[i + 1]].tolist())))
        left = np.concatenate([[0], np.cumsum(kept)])[words.first]
        return pa.RecordBatch.from_arrays(
            [batch.column(f"_{i}") for i in range(len(keep))]
            + [pa.array(words.counts), pa.array(words.counts - np.diff(left)),
               pa.array(texts, pa.binary()).cast(pa.string())],
            names=[*(f"_{i}" for i in range(len(keep))), "n_words", "n_removed", "kept_text"])

    result = map_text(source.join(marks, ["doc", "print"], "left"), run, schema)
    return result.select(*[F.col(f"_{i}").alias(c) for i, c in enumerate(keep)], "n_words", "n_removed", "kept_text")
