"""How two tokenizers cut the same texts, and which of their tokens stand for each other.

Each different text is encoded once by both vocabularies, however often it occurs.  Both
cover the same bytes, a blank and the text, so the byte offsets at which tokens of both end
cut them into groups.  The last tokens of a group are linked.  A pair of ids counts as often
as it is linked in the corpus, each text weighted by its number of copies.

The texts meet in a shuffle on their whole wording.  The encoded form is written once to the
shared folder; pair counts and measures are taken from there, so nothing is encoded twice.
The pair counts are sent to all tasks.  Their number is bounded by the vocabularies, not by
the corpus: of two linked tokens one ends with the other, and a token has few endings.

Null and empty texts, and texts that a vocabulary cannot give back byte by byte, have no
tokens: their numbers are 0 and the digest of their groups is ''.  Repeated rows each keep
a row of their own.  A text is encoded whole in one task.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattflow.llm.textcols import _BYTE_CODE, binary_column, list_values, map_text, span_hashes, text_bytes
from wattflow.llm.tokens import ColumnTokenizer, Tokens, vocabulary_text
from wattflow.session import checkpointed, fresh_path, ship_package

PIECES = "piece_bpe_32k.model"
LINK_BITS = 15           # a link is the first id, shifted by so many bits, plus the second id
HOT_SHARE = 1000         # a text that makes up more than this part of all rows is joined in several parts
LEAST_PART = 1000        # rows that one part has at least

_ALIGNED = "key binary, copies bigint, n_a bigint, n_b bigint, n_groups bigint, groups_sha256 string, links array<int>"


def piece_model(path: str | None = None) -> bytes:
    """A piece vocabulary's file, to be shipped to tasks; by default from ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], PIECES), "rb") as file:
        return file.read()


class PlainTokenizer(ColumnTokenizer):
    """A byte-level vocabulary for which special tokens in a text are plain text."""

    def __init__(self, vocabulary: str):
        super().__init__(vocabulary)
        self.special = []


class PieceTokenizer(ColumnTokenizer):
    """Encodes columns of texts that start with a blank, with a piece vocabulary.

    No piece holds a blank behind another character or any line break, so a text can be
    cut in front of them.  If a vocabulary has such pieces, texts are encoded whole.
    """

    UNKNOWN = -1              # id that marks a part whose pieces do not give back its bytes

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor
        self.model = SentencePieceProcessor(model_proto=model)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.bytes = [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else b"" if self.model.is_control(i)
                      or self.model.is_unknown(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.token_bytes = np.array([*map(len, self.bytes), 0], dtype=np.int64)      # the last one: UNKNOWN
        self.blank = self.model.piece_to_id("▁")
        self.cuts = not any("▁" in p.lstrip("▁") or "\n" in p for p in pieces)
        self._forget()

    def _unit_ids(self, unit: str) -> list[int]:
        if unit[0] == " ":                                # the library puts a blank in front of each text
            ids = self.model.encode(unit[1:]) or [self.blank]
        else:
            ids = self.model.encode(unit)
            ids = ids[1:] if ids and ids[0] == self.blank else [self.UNKNOWN]
        exact = b"".join([self.bytes[i] for i in ids]) == unit.encode()
        return ids if exact else [self.UNKNOWN]

    def encode(self, column: pa.Array) -> Tokens:
        data, rows = text_bytes(column)
        cut = np.zeros(len(data), dtype=bool)
        if self.cuts:
            blank = data == 0x20
            cut[1:] = blank[1:] & ~blank[:-1]
            cut |= data == 0x0A
        cut[rows[:-1]] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data))
        hashes, one, unit = np.unique(span_hashes(_BYTE_CODE[data], starts, ends, "byte"),
                                      return_index=True, return_inverse=True)
        offset, count, flat = self._lookup(hashes, data, starts[one], ends[one])
        n = count[unit]
        upto = np.concatenate([[0], np.cumsum(n)])
        ids = flat[np.repeat(offset[unit] - upto[:-1], n) + np.arange(upto[-1])]
        return Tokens(ids, upto[np.searchsorted(starts, rows)])


def _ends(tokens: Tokens, sizes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte offset at which each token ends, and which rows the tokens cover exactly."""
    length = np.concatenate([[0], np.cumsum(sizes[tokens.ids])])
    per_row = np.diff(tokens.first)
    ends = length[1:] + np.repeat(rows[:-1] - length[tokens.first[:-1]], per_row)
    unknown = np.concatenate([[0], np.cumsum(tokens.ids < 0)])[tokens.first]
    return ends, (np.diff(length[tokens.first]) == np.diff(rows)) & (np.diff(unknown) == 0)


class Aligner:
    """Aligns the tokens of whole text columns."""

    def __init__(self, vocabulary: str, model: bytes):
        self.a, self.b = PlainTokenizer(vocabulary), PieceTokenizer(model)
        n_b = len(self.b.bytes)
        if len(self.a.token_bytes) > 2**(31 - LINK_BITS) or n_b > 2**LINK_BITS:
            raise ValueError("the vocabularies have too many ids")
        # Ids as written in a group: followed by another one of their side, or the last of it.
        self.text_a = [np.array([f"{i}{end}" for i in range(len(self.a.token_bytes))], dtype=object) for end in ",|"]
        self.text_b = [np.array([f"{i}{end}" for i in range(n_b)], dtype=object) for end in ",;"]

    def align(self, column: pa.Array) -> dict[str, pa.Array]:
        """Token counts, groups and links of each text, which must not be null or empty."""
        column = pc.binary_join_element_wise(pa.scalar("", column.type), column, pa.scalar(" ", column.type))
        _, rows = text_bytes(column)
        sides, exact = [], np.ones(len(column), dtype=bool)
        for tokenizer in (self.a, self.b):
            tokens = tokenizer.encode(column)
            ends, whole = _ends(tokens, tokenizer.token_bytes, rows)
            exact &= whole
            sides.append((tokens, ends))
        found = []
        for tokens, ends in sides:
            n = np.where(exact, np.diff(tokens.first), 0)
            keep = np.repeat(exact, np.diff(tokens.first))
            found.append((tokens.ids[keep], ends[keep], n, np.concatenate([[0], np.cumsum(n)])))
        (id_a, end_a, n_a, first_a), (id_b, end_b, n_b, first_b) = found
        at = np.searchsorted(end_b, end_a)
        last_a = end_b[np.minimum(at, len(end_b) - 1)] == end_a if len(end_b) else np.zeros(0, dtype=bool)
        last_b = np.zeros(len(id_b), dtype=bool)
        last_b[at[last_a]] = True
        links = (id_a[last_a] << LINK_BITS) + id_b[at[last_a]]
        groups = np.concatenate([[0], np.cumsum(last_a)])[first_a]
        # In writing, a group's ids of one side come before those of the other.
        ends_a, ends_b = np.flatnonzero(last_a) + 1, np.flatnonzero(last_b) + 1
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        written = np.empty(len(id_a) + len(id_b), dtype=object)
        for ids, last, texts, place in (
                (id_a, last_a, self.text_a, np.concatenate([[0], ends_b])[group_a]),
                (id_b, last_b, self.text_b, ends_a[group_b] if len(ends_a) else group_b)):
            place = np.arange(len(ids)) + place
            written[place[~last]], written[place[last]] = texts[0][ids[~last]], texts[1][ids[last]]
        bounds = (first_a + first_b).tolist()
        digests = [hashlib.sha256("".join(written[s:e].tolist())[:-1].encode()).hexdigest() if e > s else ""
                   for s, e in zip(bounds[:-1], bounds[1:])]
        return {"n_a": pa.array(n_a), "n_b": pa.array(n_b), "n_groups": pa.array(np.diff(groups)),
                "groups_sha256": pa.array(digests, pa.string()),
                "links": binary_column(links.astype(np.int32), groups, pa.int32())}


_LOADED: dict[int, Aligner] = {}


def _aligner(vocabulary: str, model: bytes) -> Aligner:
    key = hash((vocabulary, model))
    if key not in _LOADED:
        _LOADED[key] = Aligner(vocabulary, model)
    return _LOADED[key]


def align_texts(texts: DataFrame, vocabulary: str | None = None, pieces: str | None = None) -> DataFrame:
    """Each different text of ``texts (text)`` with its copies, token counts, groups and links.

    ``key`` is the SHA-256 of the text; null and empty texts are left out.  ``vocabulary``
    and ``pieces`` are the paths of the two tokenizer files.
    """
    spark = texts.sparkSession
    files = spark.sparkContext.broadcast((vocabulary_text(vocabulary), piece_model(pieces)))

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        aligned = _aligner(*files.value).align(batch.column("text"))
        return pa.RecordBatch.from_pydict({"key": batch.column("key"), "copies": batch.column("copies"), **aligned})

    different = texts.filter("text <> ''").groupBy("text").agg(F.count(F.lit(1)).alias("copies"))
    path = fresh_path(spark, "aligned-texts")
    map_text(different.select(_key().alias("key"), "copies", "text"), run, _ALIGNED).write.parquet(path)
    return spark.read.parquet(path)


def _key() -> Column:
    return F.unhex(F.sha2("text", 256))


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``(a_id, b_id, count, best)``: how often two ids are linked in the corpus.

    ``best`` marks the pairs linked most often among those of their ``b_id``, ties included.
    """
    counts = (aligned.select(F.explode("links").alias("link"), "copies")
              .groupBy("link").agg(F.sum("copies").alias("count"))
              .select(F.shiftright("link", LINK_BITS).alias("a_id"),
                      F.col("link").bitwiseAND(2**LINK_BITS - 1).alias("b_id"), "count"))
    most = F.max("count").over(Window.partitionBy("b_id"))
    return counts.withColumn("best", F.col("count") == most)


def _measured(aligned: DataFrame) -> DataFrame:
    """The measures of each different text; ``pair_counts`` go to all tasks."""
    spark = aligned.sparkSession
    pairs = pair_counts(aligned).toPandas().sort_values(["a_id", "b_id"])
    links = (pairs["a_id"].to_numpy(np.int64) << LINK_BITS) + pairs["b_id"].to_numpy(np.int64)
    table = spark.sparkContext.broadcast((links.astype(np.int32), pairs["count"].to_numpy(), pairs["best"].to_numpy(bool)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, count, best = table.value
        for batch in batches:
            found, first = list_values(batch.column("links"))
            at = np.searchsorted(known, found)
            sums = {"n_best": best[at], "count_sum": count[at]}
            columns = {c: batch.column(c) for c in ("key", "copies", "n_a", "n_b", "n_groups", "groups_sha256")}
            for name, values in sums.items():
                total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
                columns[name] = pa.array(total[first[1:]] - total[first[:-1]])
            yield pa.RecordBatch.from_pydict(columns)

    ship_package(spark)
    return aligned.mapInArrow(run, "key binary, copies bigint, n_a bigint, n_b bigint, n_groups bigint, "
                                   "groups_sha256 string, n_best bigint, count_sum bigint")


def alignment_measures(docs: DataFrame, vocabulary: str | None = None, pieces: str | None = None) -> DataFrame:
    """How well the tokens of each document fit: one row for each row of ``docs (doc_id, text)``.

    ``n_links`` equals ``n_groups``, as a group has one link.  ``n_best`` counts the links
    whose pair is the most frequent one of its ``b_id``; ``count_sum`` adds up the counts of
    all links.  An empty table gives an empty result.
    """
    measured = checkpointed(_measured(align_texts(docs.select("text"), vocabulary, pieces)))
    # Rows of a text with many copies are dealt into parts, each with its own row of measures.
    rows = measured.agg(F.sum("copies")).first()[0] or 0
    part = max(rows // HOT_SHARE, LEAST_PART)
    parts = F.ceil(F.col("copies") / part).cast("int")
    hot = measured.filter(F.col("copies") > part).select("key", parts.alias("parts"))     # HOT_SHARE rows at most
    dealt = measured.select("*", F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"))
    keyed = (docs.select("doc_id", _key().alias("key")).join(F.broadcast(hot), "key", "left")
             .withColumn("part", F.pmod(F.xxhash64("doc_id"), F.coalesce("parts", F.lit(1))).cast("int")))
    joined = keyed.join(dealt, ["key", "part"], "left")
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(name) for name, c in
              (("n_a", "n_a"), ("n_b", "n_b"), ("n_groups", "n_groups"), ("n_links", "n_groups"), ("n_best", "n_best"),
               ("count_sum", "count_sum"))]
    return joined.select("doc_id", *counts, F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"))
