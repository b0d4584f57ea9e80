"""Log-likelihood of whole documents under a recurrent language model.

The model predicts each word's class from all words before it.  Frequent words
are then predicted within their class, rare ones (told apart by their endings)
by how often the training documents use them.  Word counts and recurrent weights
learn from all training documents.  The weights do so in shards and are averaged
after each pass; the next pass starts from the average, which carries what one
shard taught to all others.

Documents are dealt into chunks of bounded size.  A chunk's distinct words are
joined with the counts, and the counts come back to the chunk: the vocabulary as
a whole is on no machine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattflow.llm import recurrent as net
from wattflow.llm.textcols import row_slices, words_of
from wattflow.session import checkpointed, ship_package

CHUNK_BYTES = 12_000_000
SHARD_BYTES = 6_000_000             # text of one training shard
PASSES = 2                          # over all training documents
END = -1                            # closes every document; word hashes keep clear of it


def word_codes(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and kind of each word and closing end, and each row's range of them.

    The kind of a word follows from its last two bytes, which tell languages and endings.
    """
    codes, kinds, counts = [], [], []
    for low, high in row_slices(column):
        words = words_of(column.slice(low, high - low), lower=True)
        last = words.data[words.ends - 1].astype(np.uint64)
        previous = np.where(words.ends - words.starts > 1, words.data[np.maximum(words.ends - 2, 0)], 0).astype(np.uint64)
        kind = ((last * np.uint64(251) + previous) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(59)).astype(np.int64)
        codes.append(np.insert(words.hashes().view(np.int64), words.first[1:], END))
        kinds.append(np.insert(kind, words.first[1:], 0))
        counts.append(words.counts + 1)
    if not counts:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(1, np.int64)
    return np.concatenate(codes), np.concatenate(kinds), np.concatenate([[0], np.cumsum(np.concatenate(counts))])


def _word_ids(codes: np.ndarray, kinds: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """Network ids: the rank of a frequent word, or its kind."""
    order = np.argsort(frequent)
    at = np.minimum(np.searchsorted(frequent[order], codes), max(len(frequent) - 1, 0))
    known = frequent[order][at] == codes if len(frequent) else np.zeros(len(codes), dtype=bool)
    return np.where(known, order[at] if len(frequent) else 0, net.FREQUENT + kinds)


def chunked(docs: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """``docs`` with ``chunk``, a number shared by about ``chunk_bytes`` of text."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return docs.withColumn("chunk", F.pmod(F.xxhash64("doc_id", "text"), F.lit(int(size // chunk_bytes) + 1)))


def chunk_words(docs: DataFrame) -> DataFrame:
    """``(chunk, word, kind, n)``: distinct words of each chunk and how often training texts use them."""
    def run(group: pa.Table) -> pa.Table:
        codes, kinds, first = word_codes(group.column("text").combine_chunks())
        train = np.repeat(~group.column("held_out").to_numpy(), np.diff(first))
        words, one, inverse = np.unique(codes, return_index=True, return_inverse=True)
        return pa.table({"chunk": pa.array(np.full(len(words), group.column("chunk")[0].as_py())), "word": words,
                         "kind": kinds[one].astype(np.int32), "n": np.bincount(inverse, train, len(words)).astype(np.int64)})

    return docs.select("chunk", "held_out", "text").groupBy("chunk").applyInArrow(
        run, "chunk bigint, word bigint, kind int, n bigint")


def training_shards(docs: DataFrame, frequent: np.ndarray) -> DataFrame:
    """``(ids,)``: the network ids of all training documents as 32-bit numbers, one row a shard."""
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def run(group: pa.Table) -> pa.Table:
        codes, kinds, _ = word_codes(group.sort_by("doc_id").column("text").combine_chunks())
        return pa.table({"ids": pa.array([_word_ids(codes, kinds, shared.value).astype("<i4").tobytes()], pa.binary())})

    dealt = chunked(docs.filter(~F.col("held_out")).select("doc_id", "text"), SHARD_BYTES)
    return dealt.groupBy("chunk").applyInArrow(run, "ids binary")


def train_network(docs: DataFrame, frequent: np.ndarray, passes: int = PASSES) -> np.ndarray:
    """Recurrent weights learnt from all training documents, averaged over shards after each pass."""
    shards = checkpointed(training_shards(docs, frequent))
    weights = net.initial_weights()
    for turn in range(passes):
        shared = docs.sparkSession.sparkContext.broadcast((weights, 0.01 / (1 + turn)))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            start, rate = shared.value
            for batch in batches:
                for shard in batch.column("ids"):
                    ids = np.frombuffer(shard.as_buffer(), "<i4").astype(np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([net.train(start, ids, rate=rate)], pa.list_(pa.float32())), pa.array([len(ids)], pa.int64())],
                        names=["weights", "n"])

        learnt = shards.mapInArrow(run, "weights array<float>, n bigint")
        mean = (learnt.select("n", F.posexplode("weights").alias("place", "weight")).groupBy("place")
                .agg((F.sum(F.col("weight") * F.col("n")) / F.sum("n")).alias("weight")).orderBy("place").toArrow())
        if not mean.num_rows:                                # no training text at all
            break
        weights = mean.column("weight").to_numpy().astype(np.float32)
    return weights


def score_documents(docs: DataFrame, held_out: str = "held_out") -> DataFrame:
    """Per document: ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``.

    ``docs`` has ``doc_id``, ``text`` and a boolean ``held_out``; the model learns from rows
    where it is false.  Tokens are the words of the text, A-Z lower-cased, and one end.
    ``base_score`` sums the add-one smoothed log10 frequencies of the tokens, ``score`` is the
    network's log10 probability of the text.  Null and empty texts consist of the end alone.
    Repeated rows are scored each.
    """
    ship_package(docs.sparkSession)
    dealt = chunked(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                                F.coalesce(F.col(held_out), F.lit(False)).alias("held_out")))
    words = checkpointed(chunk_words(dealt))
    counts = checkpointed(words.groupBy("word").agg(F.sum("n").alias("c"), F.max("kind").alias("kind")).filter("c > 0"))
    top = counts.orderBy(F.desc("c"), "word").limit(net.FREQUENT).toArrow()
    frequent = top.column("word").to_numpy()
    by_kind = counts.groupBy("kind").agg(F.sum("c").alias("n"), F.count(F.lit(1)).alias("v")).collect()
    mass = np.ones(net.RARE)                                 # tokens and words of each rare kind, and one for unseen words
    for row in by_kind:
        mass[row.kind] += row.n + row.v
    np.subtract.at(mass, top.column("kind").to_numpy(), top.column("c").to_numpy() + 1)
    tokens, distinct = sum(row.n for row in by_kind), sum(row.v for row in by_kind)
    weights = train_network(dealt, frequent)
    shared = docs.sparkSession.sparkContext.broadcast((weights, frequent, mass))

    def run(group: pa.Table, counted: pa.Table) -> pa.Table:
        flat, known, kind_mass = shared.value
        codes, kinds, first = word_codes(group.column("text").combine_chunks())
        word, c = counted.column("word").to_numpy(), counted.column("c").to_numpy()
        order = np.argsort(word)
        count = c[order][np.searchsorted(word[order], codes)]
        owner = np.repeat(np.arange(group.num_rows), np.diff(first))
        ids = _word_ids(codes, kinds, known)
        rare = ids >= net.FREQUENT

        def total(values: np.ndarray, rows: np.ndarray = owner) -> np.ndarray:
            return np.bincount(rows, values, minlength=group.num_rows)

        plain = np.log10(count + 1.0)
        within = total(plain[rare] - np.log10(kind_mass[kinds[rare]]), owner[rare])
        n = np.diff(first)
        return pa.table({
            "doc_id": group.column("doc_id"), "held_out": group.column("held_out"), "n_tokens": n,
            "n_known": total(count > 0).astype(np.int64), "train_tokens": np.full(len(n), tokens, dtype=np.int64),
            "base_score": total(plain) - n * np.log10(float(tokens + distinct + 1)),
            "score": net.document_scores(flat, ids, first) / np.log(10) + within})

    joined = words.select("chunk", "word").join(counts.select("word", "c"), "word", "left").select(
        "chunk", "word", F.coalesce("c", F.lit(0)).alias("c"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return dealt.groupBy("chunk").cogroup(joined.groupBy("chunk")).applyInArrow(
        run, f"doc_id {kind}, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
             "base_score double, score double")
