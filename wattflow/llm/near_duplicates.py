"""Near-duplicate texts by weighted Jaccard similarity of their word shingles.

A text is a multiset of five-word shingles.  BagMinHash draws its signature: each
shingle has a Poisson process over time and weight, the weights (here whole
counts) being discretised hierarchically into blocks 1, 1, 2, 4, ...; a point
counts for a text if its weight level lies below the text's count of the shingle.
Each register keeps its earliest point.  Two texts share a register with a
probability equal to their weighted Jaccard similarity, without bias.

Bands of registers propose candidates, and multisets are compared exactly.  Copies
are collapsed first.  Texts that share a bucket of a band are compared with its hub,
the text that meets most others, not with each other.  Only texts that stay outside
their hub's component are then compared with all texts of that hub, as matrix
products over blocks of about a hundred texts.  So no link between components is
lost, and a large group of near copies yields a few rows a member, not all pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattflow.llm.components import connected_components
from wattflow.llm.textcols import map_text, mix, span_hashes, window_hashes, words_of
from wattflow.session import checkpointed

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_ROWS = 25, 5        # a pair at 0.8 shares no band with a chance of 5e-5
BLOCK = 100                     # texts of a block when a hub's texts are compared

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def _draw(state: np.ndarray, step: int) -> np.ndarray:
    """The ``step``-th random 64 bits of each state."""
    return mix(state + np.uint64(step * int(_GOLDEN) % 2**64))


def shingles(column: pa.Array, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of all rows and the row of each; a shorter text is one shingle."""
    words = words_of(column)
    hashes, first = words.hashes(), words.first
    grams, starts = window_hashes(hashes, first, size)
    short = np.flatnonzero((words.counts > 0) & (words.counts < size))
    whole = span_hashes(hashes, first[short], first[short + 1], "word")
    return np.concatenate([grams, whole]), np.concatenate([words.row_of()[starts], short])


def _counted(grams: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct ``(row, shingle)``: sorted key, shingle, row and count."""
    keys = mix(grams + (row.astype(np.uint64) + np.uint64(1)) * _GOLDEN)
    order = np.argsort(keys)
    keys = keys[order]
    heads = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[heads], grams[order[heads]], row[order[heads]], np.diff(np.append(heads, len(keys)))


def _uniform(state: np.ndarray, step: int) -> np.ndarray:
    bits = _draw(state, step)
    return ((bits >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53


def signatures(grams: np.ndarray, row: np.ndarray, n_rows: int, registers: int) -> np.ndarray:
    """BagMinHash signature of each row: the earliest accepted point of every register."""
    _, element, owner, count = _counted(grams, row)
    weight = np.bincount(owner, count, minlength=n_rows)
    result = np.full(n_rows * registers, np.inf)
    # By this time all registers of a row have a point but for one row in a hundred.
    horizon = np.where(weight > 0, (np.log(registers) + 4.5) / np.maximum(weight, 1), 0)
    open_rows = weight > 0
    while open_rows.any():
        mine = open_rows[owner]
        low, length = 0, 1                                   # blocks [0,1) [1,2) [2,4) [4,8) ...
        while (inside := np.flatnonzero(mine & (count > low))).size:
            state = mix(element[inside] ^ np.uint64(low * 2 + 1))
            who, limit, until = owner[inside], count[inside], horizon[owner[inside]]
            time = -np.log(_uniform(state, 0)) / (registers * length)
            step = 1
            while True:
                alive = np.flatnonzero(time <= until)
                if not alive.size:
                    break
                state, who, limit, until, time = (x[alive] for x in (state, who, limit, until, time))
                bits = _draw(state, step)
                register = (bits >> np.uint64(32)) % np.uint64(registers)
                level = low + (bits & np.uint64(0xFFFFFFFF)) % np.uint64(length)
                fits = level < limit.astype(np.uint64)
                np.minimum.at(result, (who * registers + register.astype(np.int64))[fits], time[fits])
                time = time - np.log(_uniform(state, step + 1)) / (registers * length)
                step += 2
            low, length = low + length, max(1, low + length)
        found = result.reshape(n_rows, registers)
        open_rows &= np.isinf(found).any(axis=1)
        horizon[open_rows] *= 2
    return result.reshape(n_rows, registers)


def _content_key() -> Column:
    return F.md5("text")


def band_buckets(texts: DataFrame, bands: int = BANDS, rows: int = BAND_ROWS) -> DataFrame:
    """``(bucket, node)``: one row for each text and band."""
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        grams, row = shingles(batch.column("text"))
        signature = signatures(grams, row, batch.num_rows, bands * rows).view(np.uint64)
        starts = np.arange(0, signature.size, rows)
        bucket = span_hashes(mix(signature.ravel()), starts, starts + rows, "word")
        bucket = mix(bucket + np.tile(np.arange(bands, dtype=np.uint64), batch.num_rows))
        filled = np.repeat(np.bincount(row, minlength=batch.num_rows) > 0, bands)
        node = np.repeat(np.arange(batch.num_rows), bands)[filled]
        return pa.RecordBatch.from_arrays(
            [pa.array(bucket[filled].view(np.int64)), batch.column("node").take(pa.array(node))], names=["bucket", "node"])

    return map_text(texts.select("node", "text"), run, "bucket bigint, node string")


def similar_pairs(pairs: DataFrame, texts: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The pairs ``(a, b)`` whose shingle multisets overlap enough, compared exactly."""
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        sides = [_counted(*shingles(batch.column(c))) for c in ("text_a", "text_b")]
        (key_a, _, row_a, n_a), (key_b, _, row_b, n_b) = sides
        size = sum(np.bincount(r, n, minlength=batch.num_rows) for r, n in ((row_a, n_a), (row_b, n_b)))
        at = np.minimum(np.searchsorted(key_b, key_a), max(len(key_b) - 1, 0))
        both = np.flatnonzero(key_b[at] == key_a) if len(key_b) else np.zeros(0, np.int64)
        common = np.bincount(row_a[both], np.minimum(n_a[both], n_b[at[both]]), minlength=batch.num_rows)
        near = common >= similarity * np.maximum(size - common, 1) - 1e-9
        return batch.select(["a", "b"]).filter(pa.array(near))

    a = texts.select(F.col("node").alias("a"), F.col("text").alias("text_a"))
    b = texts.select(F.col("node").alias("b"), F.col("text").alias("text_b"))
    return map_text(pairs.join(a, "a").join(b, "b").select("a", "b", "text_a", "text_b"), run,
                    "a string, b string", text="text_a")


def _block_links(left: pa.Table, right: pa.Table, similarity: float) -> list[tuple[str, str]]:
    """Links between two blocks of texts, one for each text on the left and component on the right."""
    counted = []
    for side in (left, right):
        grams, row = shingles(side.column("text"))
        key, gram, owner, n = _counted(grams, row)
        # The k-th copy of a shingle is an element of its own: multisets become sets.
        nth = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        counted.append((mix(np.repeat(gram, n) + nth.astype(np.uint64) * _GOLDEN), np.repeat(owner, n)))
    (one, row_a), (two, row_b) = counted
    shared = np.intersect1d(one, two)
    common = np.zeros((left.num_rows, right.num_rows), dtype=np.float32)
    for low in range(0, len(shared), 8192):
        part, sides = shared[low:low + 8192], []
        for elements, row, n in ((one, row_a, left.num_rows), (two, row_b, right.num_rows)):
            at = np.minimum(np.searchsorted(part, elements), len(part) - 1)
            hit = part[at] == elements
            matrix = np.zeros((n, len(part)), dtype=np.float32)
            matrix[row[hit], at[hit]] = 1
            sides.append(matrix)
        common += sides[0] @ sides[1].T
    size = np.bincount(row_a, minlength=left.num_rows)[:, None] + np.bincount(row_b, minlength=right.num_rows)[None, :]
    near = common >= similarity * np.maximum(size - common, 1) - 1e-6
    part_a, part_b = left.column("part").to_pylist(), right.column("part").to_pylist()
    node_a, node_b = left.column("node").to_pylist(), right.column("node").to_pylist()
    found = {}
    for i, j in zip(*(x.tolist() for x in np.nonzero(near))):
        if part_a[i] != part_b[j]:
            found.setdefault((node_a[i], part_b[j]), node_b[j])
    return [(a, b) for (a, _), b in found.items()]


def _stray_links(named: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Links between the texts outside their hub's component and all texts of that hub.

    ``named`` holds ``(node, hub, part, stray)``.  Both sides are dealt into blocks, and each
    pair of blocks is one group of bounded size.
    """
    sizes = (named.groupBy("hub").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"),
                                      F.ceil(F.count_if("stray") / BLOCK).alias("stray_blocks"))
             .filter("stray_blocks > 0"))
    dealt = named.join(sizes, "hub").join(texts, "node")
    own = F.xxhash64("node", F.lit("block"))

    def spread(n: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))

    strays = (dealt.filter("stray").withColumn("i", F.pmod(own, "stray_blocks")).withColumn("j", spread("blocks"))
              .withColumn("left", F.lit(True)))
    others = (dealt.withColumn("j", F.pmod(own, "blocks")).withColumn("i", spread("stray_blocks"))
              .withColumn("left", F.lit(False)))
    columns = ["hub", "i", "j", "left", "node", "part", "text"]

    def compare(group: pa.Table) -> pa.Table:
        left = group.column("left")
        links = _block_links(group.filter(left), group.filter(pc.invert(left)), similarity)
        return pa.table({"a": pa.array([a for a, _ in links], pa.string()), "b": pa.array([b for _, b in links], pa.string())})

    return (strays.select(columns).union(others.select(columns)).groupBy("hub", "i", "j")
            .applyInArrow(compare, "a string, b string"))


def linked_texts(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``(node, component)`` for each text that has a near duplicate with other wording.

    Nodes are content keys; texts without words are never linked.
    """
    texts = docs.filter(F.col("text").rlike(r"[^\x20\x09-\x0D]")).select(_content_key().alias("node"), "text")
    buckets = band_buckets(texts).distinct()
    shared = buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    members = checkpointed(buckets.join(shared, "bucket"))
    met = members.groupBy("node").agg(F.sum("n").alias("met"))
    hubs = members.join(met, "node").groupBy("bucket").agg(F.max(F.struct("met", "node"))["node"].alias("hub"))
    pairs = checkpointed(members.join(hubs, "bucket").select("node", "hub").distinct())
    wording = checkpointed(texts.join(met.select("node"), "node").dropDuplicates(["node"]))

    links = checkpointed(similar_pairs(
        pairs.filter("node <> hub").select(F.col("node").alias("a"), F.col("hub").alias("b")), wording, similarity))
    parts = connected_components(links)
    of_hub = parts.select(F.col("node").alias("hub"), F.col("component").alias("hub_part"))
    part = F.coalesce("component", "node")
    named = checkpointed(pairs.join(parts, "node", "left").join(of_hub, "hub", "left")
                         .select("node", "hub", part.alias("part"), (part != F.coalesce("hub_part", "hub")).alias("stray")))
    return connected_components(links.union(_stray_links(named, wording, similarity)))


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``(doc_id, class_id, class_size)`` for each document.

    A class joins copies and chains of texts with a similarity of at least ``similarity``;
    its id is the smallest ``doc_id`` in it.  Null and blank texts are classes of their own,
    one for each document.  Repeated rows are copies like any other.
    """
    keyed = _with_class(docs.select("doc_id", "text"), similarity).select("doc_id", "_class")
    classes = keyed.filter("_class is not null").groupBy("_class").agg(
        F.min("doc_id").alias("class_id"), F.count(F.lit(1)).alias("class_size"))
    return keyed.join(classes, "_class", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"))


def _with_class(docs: DataFrame, similarity: float) -> DataFrame:
    """``docs`` with ``_class``: the key of each text's class, null for blank texts."""
    parts = checkpointed(linked_texts(docs, similarity)).toDF("_node", "_component")
    node = F.when(F.col("text").rlike(r"[^\x20\x09-\x0D]"), _content_key())
    return (docs.withColumn("_node", node).join(parts, "_node", "left")
            .withColumn("_class", F.coalesce("_component", "_node")).drop("_node", "_component"))


def drop_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with one document of each class, that with the smallest ``doc_id``; blank texts stay."""
    columns = docs.columns
    keyed = _with_class(docs, similarity)
    first = keyed.filter("_class is not null").groupBy("_class").agg(F.min("doc_id").alias("_first_id"))
    kept = keyed.join(first, "_class").filter(F.col("doc_id").eqNullSafe(F.col("_first_id"))).dropDuplicates(["_class"])
    return kept.select(columns).union(keyed.filter("_class is null").select(columns))
