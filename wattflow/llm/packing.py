"""Pack documents into training windows together with their lexical neighbours.

Each task handles its documents in shards of about a million tokens and holds
one BM25 inverted index a shard.  Documents longer than a window fill whole
windows of their own; what remains of each document waits in the index.  A seed
opens a window, its nearest unused neighbours (by BM25 over token ids) fill it,
and the one that no longer fits whole is cut: its rest seeds the next window.
Unrelated documents join only when no unused one shares a term with the seed.
So only the last window of a shard needs padding, whatever the documents' sizes,
and nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from wattflow.llm.textcols import row_slices
from wattflow.llm.tokens import column_tokenizer, vocabulary_text
from wattflow.session import ship_package

WINDOW = 2048
END_ID = 1                  # closes every document
SHARD_TOKENS = 1_000_000
QUERY_TERMS = 12            # terms of a seed that look for neighbours together, those with the most weight first
NEAREST = 16                # neighbours found at once
K1, B = 1.2, 0.75


class Neighbours:
    """BM25 inverted index of the documents of one shard."""

    def __init__(self, ids: np.ndarray, first: np.ndarray):
        n = len(first) - 1
        lengths = np.diff(first)
        keys = np.sort((ids.astype(np.int64) << 32) | np.repeat(np.arange(n), lengths))
        heads = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
        times = np.diff(np.append(heads, len(keys)))
        term, doc = keys[heads] >> 32, keys[heads] & 0xFFFFFFFF
        bounds = np.flatnonzero(np.concatenate([[True], term[1:] != term[:-1], [True]])) if len(term) else np.zeros(1, np.int64)
        df = np.diff(bounds)
        idf = np.log1p((n - df + 0.5) / (df + 0.5))
        idf[df < 2] = 0
        norm = K1 * (1 - B + B * lengths / max(1.0, lengths.mean() if n else 1.0))
        weight = np.repeat(idf, df) * times * (K1 + 1) / (times + norm[doc])
        used = weight > 0
        self.doc, self.weight = doc[used], weight[used].astype(np.float32)
        number = np.repeat(np.arange(len(df)), df)[used]
        self.lists = np.searchsorted(number, np.arange(len(df) + 1))
        order = np.argsort(self.doc, kind="stable")
        self.terms, self.own = number[order], self.weight[order]
        self.of_doc = np.searchsorted(self.doc[order], np.arange(n + 1))
        self.n = n

    def nearest(self, seed: int, unused: np.ndarray) -> Iterator[list[int]]:
        """Unused documents that share terms with ``seed``, some at a time, best first.

        Expects those it gave to be used before it is asked for more.  Weaker terms
        look for neighbours once the stronger ones find no unused document.
        """
        own = slice(self.of_doc[seed], self.of_doc[seed + 1])
        terms = self.terms[own][np.argsort(-self.own[own], kind="stable")]
        for at in range(0, len(terms), QUERY_TERMS):
            spans = [slice(self.lists[t], self.lists[t + 1]) for t in terms[at:at + QUERY_TERMS]]
            score = np.bincount(np.concatenate([self.doc[s] for s in spans]),
                                np.concatenate([self.weight[s] for s in spans]), self.n)
            while len(found := np.flatnonzero(score * unused)):
                if len(found) > NEAREST:
                    found = found[np.argpartition(-score[found], NEAREST)[:NEAREST]]
                yield found[np.argsort(-score[found], kind="stable")].tolist()


def pack(ids: np.ndarray, first: np.ndarray, window: int = WINDOW) -> list[tuple[int, int, int, int, int]]:
    """Pieces ``(document, start, length, sequence, offset)`` that use each id once."""
    lengths = np.diff(first)
    pieces, sequence = [], 0
    for doc in np.flatnonzero(lengths >= window).tolist():
        for start in range(0, int(lengths[doc]) - window + 1, window):
            pieces.append((doc, start, window, sequence, 0))
            sequence += 1
    start = lengths // window * window
    rest = lengths - start
    of_rest = np.concatenate([[0], np.cumsum(rest)])
    index = Neighbours(ids[np.repeat(first[:-1] + start - of_rest[:-1], rest) + np.arange(of_rest[-1])], of_rest)
    unused = rest > 0
    order = np.argsort(-rest, kind="stable")
    turn, room = 0, window
    fitting: list[int] = []
    more: Iterator[list[int]] = iter(())

    def place(doc: int) -> None:
        """Lay what is left of a document into the window, and its end into the next one."""
        nonlocal room, sequence
        while rest[doc]:
            length = int(min(rest[doc], room))
            pieces.append((doc, int(start[doc]), length, sequence, window - room))
            start[doc] += length
            rest[doc] -= length
            room -= length
            if not room:
                room, sequence = window, sequence + 1
        unused[doc] = False

    while True:
        while fitting and not unused[fitting[0]]:
            fitting.pop(0)
        fitting = fitting or next(more, [])
        related = bool(fitting)
        if not related:
            while turn < len(order) and not unused[order[turn]]:
                turn += 1
            if turn == len(order):
                return pieces
            fitting = [int(order[turn])]
        # The nearest that fits whole goes first; if none does, the nearest is cut.
        chosen = next((d for d in fitting if unused[d] and rest[d] <= room), fitting[0])
        opens, before = room == window, sequence
        place(chosen)
        if opens or not related or sequence != before:
            fitting, more = [], index.nearest(chosen, unused)


def pack_documents(docs: DataFrame, vocabulary: str | None = None, window: int = WINDOW) -> DataFrame:
    """One row per piece: ``doc_id, start, length, ids, doc_tokens, sequence_id, offset``.

    ``ids`` holds the piece's token ids as little-endian 32-bit numbers.  Every document,
    null and empty texts too, ends with one closing id; repeated rows are packed each.
    ``vocabulary`` is the path of a tokenizer file, read here and sent to the tasks.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary_text(vocabulary))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def shard_rows(names: list, parts: list, sizes: list, sequences: int) -> tuple[pa.RecordBatch, int]:
        ids = np.concatenate(parts)
        first = np.concatenate([[0], np.cumsum(np.concatenate(sizes))]).astype(np.int64)
        doc, start, length, sequence, offset = np.array(pack(ids, first, window), dtype=np.int64).T
        at = (first[doc] + start).tolist()
        body = memoryview(ids.astype("<u4").tobytes())
        values = [bytes(body[4 * a:4 * (a + n)]) for a, n in zip(at, length.tolist())]
        batch = pa.RecordBatch.from_arrays(
            [pa.concat_arrays(names).take(pa.array(doc)), pa.array(start), pa.array(length), pa.array(values, pa.binary()),
             pa.array(np.diff(first)[doc]), pa.array(sequence + sequences), pa.array(offset)],
            names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
        return batch, sequences + int(sequence.max()) + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = column_tokenizer(shared.value)
        sequences = TaskContext.get().partitionId() << 40
        names, parts, sizes, held = [], [], [], 0
        for batch in batches:
            if not batch.num_rows:
                continue
            for low, high in row_slices(batch.column("text")):
                tokens = tokenizer.encode(batch.column("text").slice(low, high - low))
                names.append(batch.column("doc_id").slice(low, high - low))
                parts.append(np.insert(tokens.ids, tokens.first[1:], END_ID))
                sizes.append(np.diff(tokens.first) + 1)
                held += len(parts[-1])
                if held >= SHARD_TOKENS:
                    packed, sequences = shard_rows(names, parts, sizes, sequences)
                    yield packed
                    names, parts, sizes, held = [], [], [], 0
        if names:
            yield shard_rows(names, parts, sizes, sequences)[0]

    ship_package(docs.sparkSession)
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint")
