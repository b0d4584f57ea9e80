"""Count the tokens of a text's sections without encoding the sections apart.

Tokens depend on their surroundings, so encoding each section by itself gives
other counts than the whole text has.  Here the whole text is encoded once, each
token's character span is joined to the sections it overlaps, and a token across
a boundary goes to one section by a stated rule.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wattflow.llm.textcols import list_values, map_text, text_bytes
from wattflow.llm.tokens import column_tokenizer, vocabulary_text

RULES = ("most", "start", "end")


def with_line_sections(docs: DataFrame) -> DataFrame:
    """Add ``bounds``, the character offsets that cut each text into lines.

    A line includes its line break, so lines tile the text; an empty text has no line.
    """
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, rows = text_bytes(batch.column("text"))
        place = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        after = np.flatnonzero(data == 0x0A) + 1
        cuts = np.unique(np.concatenate([rows, after]))
        cuts = cuts[:-1] if len(data) else cuts[:0]
        row = np.searchsorted(rows, cuts, side="right") - 1           # the row that a line starts in
        size = np.diff(rows)
        n = np.bincount(row, minlength=len(size)) + (size > 0)
        offsets = np.concatenate([[0], np.cumsum(n)])
        values = np.zeros(offsets[-1], dtype=np.int32)
        values[offsets[:-1][row] + np.arange(len(cuts)) - np.searchsorted(row, row)] = place[cuts] - place[rows[row]]
        full = np.flatnonzero(size > 0)
        values[offsets[1:][full] - 1] = place[rows[1:]][full] - place[rows[:-1]][full]
        bounds = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values))
        return pa.RecordBatch.from_arrays([*batch.columns, bounds], names=[*batch.schema.names, "bounds"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return map_text(docs, run, f"{fields}, bounds array<int>")


def section_token_counts(docs: DataFrame, rule: str = "most", vocabulary: str | None = None) -> DataFrame:
    """``(doc_id, n_tokens, section_tokens)``: the tokens of each text, whole and by section.

    ``bounds`` of a document are ascending character offsets; section ``i`` runs from
    ``bounds[i]`` to ``bounds[i + 1]``.  A token that overlaps several sections goes to the
    one with most of its characters, the earlier one on a tie (``most``), to the one it
    starts in (``start``) or ends in (``end``).  Tokens outside all sections count in
    ``n_tokens`` only.  A character that is split over tokens belongs to each of them.
    Null and empty texts have no tokens, and null bounds mean no sections.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {', '.join(RULES)}")
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary_text(vocabulary))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        tokenizer = column_tokenizer(shared.value)
        tokens = tokenizer.encode(batch.column("text"))
        data, rows = text_bytes(batch.column("text"))
        place = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        stop = np.cumsum(tokenizer.token_bytes[tokens.ids])
        low = place[stop - tokenizer.token_bytes[tokens.ids] + 1] - 1      # the character of the first byte
        high = place[stop]
        bounds, offsets = list_values(batch.column("bounds"))
        n = np.diff(offsets)
        # Row starts in characters, with one spare position a row so that rows never touch.
        shift = place[rows[:-1]] + np.arange(batch.num_rows)
        edges = bounds + np.repeat(shift, n)
        row = np.repeat(np.arange(batch.num_rows), np.diff(tokens.first))
        low, high = low + row, high + row
        first = np.searchsorted(edges, low, side="right") - 1
        last = np.searchsorted(edges, high - 1, side="right") - 1
        owner = {"start": first, "end": last}.get(rule)
        if owner is None:
            owner, best = first.copy(), np.full(len(first), -1)
            span = int((last - first).max(initial=0))
            for step in range(span + 1):                                   # few tokens cross more than one edge
                at = first + step
                inside = (at <= last) & (at >= 0) & (at + 1 < len(edges))
                share = np.zeros(len(at), dtype=np.int64)
                k = at[inside]
                share[inside] = np.minimum(edges[k + 1], high[inside]) - np.maximum(edges[k], low[inside])
                better = inside & (share > best)
                owner[better], best[better] = at[better], share[better]
        valid = (owner >= offsets[row]) & (owner + 1 < offsets[row + 1])
        counts = np.bincount(owner[valid], minlength=len(edges))
        inner = np.ones(len(edges), dtype=bool)
        inner[offsets[1:][n > 0] - 1] = False                              # a row's last edge opens no section
        sections = np.maximum(n - 1, 0)
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(np.diff(tokens.first)),
             pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sections)]).astype(np.int32)),
                                      pa.array(counts[inner].astype(np.int64)))],
            names=["doc_id", "n_tokens", "section_tokens"])

    return map_text(docs.select("doc_id", "text", "bounds"), run,
                    f"doc_id {kind}, n_tokens bigint, section_tokens array<bigint>")
