"""Find benchmark passages in training documents with a positional inverted index.

1. Count, over the whole corpus, the words that occur in benchmark items.
2. Cut each item into phrases (windows of consecutive words) and find the rarest
   words of each.  In a reworded phrase one word in ten may be changed, so a phrase
   with more words that the corpus lacks cannot occur.
3. Index only those rare words: ``(term, text_key, positions)``.
4. Intersect the lists after subtracting each word's offset in the item: where two
   rare words of a phrase point to alignments at most ``SLOP`` apart, the phrase may
   stand there.
5. Compare the words around these alignments in the text, which leaves exact
   occurrences and reworded ones.

Texts are keyed by their content, so copies share one entry of the index.  What
the scans receive is a bitmap of fixed size; its false hits drop out in joins.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattflow.llm.textcols import PUNCTUATION, binary_column, map_text, words_of
from wattflow.session import checkpointed

PHRASE_WORDS = 10
WORDS_A_CHANGE = 10          # a reworded phrase keeps all but one word in so many
SLOP = 5                     # words by which those it keeps may be displaced
BITMAP_BITS = 2**23          # one megabyte in every scan task, whatever the benchmark's size


def text_key() -> Column:
    """64-bit key of a text's content; null counts as empty."""
    return F.xxhash64(F.coalesce("text", F.lit("")))


def _hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = words_of(column, PUNCTUATION, lower=True)
    return words.hashes().view(np.int64), words.first


def item_words(benchmark: DataFrame) -> DataFrame:
    """``(item_key, item_id, words)``: each distinct item with its word hashes in order."""
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        hashes, first = _hashes(batch.column("text"))
        return pa.RecordBatch.from_arrays(
            [batch.column("item_key"), batch.column("item_id"), binary_column(hashes, first, pa.int64())],
            names=["item_key", "item_id", "words"])

    kind = benchmark.schema["item_id"].dataType.simpleString()
    keyed = benchmark.select(F.xxhash64("item_id", "text").alias("item_key"), "item_id", "text").distinct()
    return (map_text(keyed, run, f"item_key bigint, item_id {kind}, words array<bigint>")
            .filter(F.size("words") > 0))


def _bitmap(terms: DataFrame, bits: int = BITMAP_BITS) -> np.ndarray:
    """Bitmap of the terms' low bits: at most ``bits / 8`` bytes reach the driver."""
    slot = F.col("term").bitwiseAND(F.lit(bits - 1)) + 1          # bitmap buckets count from one
    parts = (terms.select(slot.alias("slot"))
             .groupBy(F.bitmap_bucket_number("slot").alias("bucket"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bitmap")).collect())
    found = np.zeros(bits // 8, dtype=np.uint8)
    for row in parts:
        part = np.frombuffer(bytes(row.bitmap), np.uint8)
        found[(row.bucket - 1) * len(part):row.bucket * len(part)] = part
    return found


def _known(hashes: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    slot = hashes & (len(bitmap) * 8 - 1)
    return (bitmap[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 == 1


def term_counts(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """``(term, n)``: occurrences in all texts of the given terms, without those that never occur."""
    shared = docs.sparkSession.sparkContext.broadcast(_bitmap(terms))

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        hashes, _ = _hashes(batch.column("text"))
        found, n = np.unique(hashes[_known(hashes, shared.value)], return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], names=["term", "n"])

    return map_text(docs.select("text"), run, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n"))


def rare_places(items: DataFrame, counts: DataFrame, size: int = PHRASE_WORDS) -> DataFrame:
    """Places in each item of the rarest words of its phrases: ``(item_key, place, term)``.

    An item shorter than ``size`` is one phrase.  Of each phrase that can occur, exactly or
    reworded, so many words are taken that two are left after the changes it may have.
    """
    placed = items.select("item_key", F.size("words").alias("length"), F.posexplode("words").alias("place", "term"))
    counted = placed.join(counts, "term", "left")
    ahead = Window.partitionBy("item_key").orderBy("place").rowsBetween(0, size - 1)
    ranked = F.array_sort(F.collect_list(F.when(F.col("n") > 0, F.struct("n", "place", "term"))).over(ahead))
    width = F.least("length", F.lit(size))
    changes = F.floor(width / WORDS_A_CHANGE).cast("int") - (width - F.size("ranked"))
    return (counted.withColumn("ranked", ranked)
            .filter((F.col("place") == 0) | (F.col("place") + size <= F.col("length")))
            .withColumn("changes", changes).filter("changes >= 0")
            .select("item_key", F.explode(F.slice("ranked", F.lit(1), F.col("changes") + 2)).alias("word"))
            .select("item_key", "word.place", "word.term").distinct())


def index_terms(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Positional postings ``(term, text_key, positions)`` of the given terms, one per distinct text."""
    shared = docs.sparkSession.sparkContext.broadcast(_bitmap(terms))

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        hashes, first = _hashes(batch.column("text"))
        at = np.flatnonzero(_known(hashes, shared.value))
        row = np.searchsorted(first, at, side="right") - 1
        order = np.lexsort((at, hashes[at], row))
        at, row = at[order], row[order]
        new = np.ones(len(at), dtype=bool)
        new[1:] = (row[1:] != row[:-1]) | (hashes[at][1:] != hashes[at][:-1])
        heads = np.flatnonzero(new)
        return pa.RecordBatch.from_arrays(
            [pa.array(hashes[at[heads]]), batch.column("text_key").take(pa.array(row[heads])),
             binary_column((at - first[row]).astype(np.int32), np.append(heads, len(at)), pa.int32())],
            names=["term", "text_key", "positions"])

    postings = map_text(docs.select("text", text_key().alias("text_key")), run,
                        "term bigint, text_key bigint, positions array<int>")
    return postings.dropDuplicates(["term", "text_key"])


def alignments(postings: DataFrame, items: DataFrame, rare: DataFrame) -> DataFrame:
    """Where rare words of an item stand in a text: ``(text_key, item_key, least, shift, places)``.

    ``shift`` is the position in the text minus the place in the item; ``places`` are the
    rare words of the item found at that alignment; ``least`` is how many a phrase needs.
    Texts with fewer different rare words of an item are left out before their positions are
    listed.  All steps for a text and an item follow one shuffle.
    """
    wanted = rare.join(items.select("item_key", F.least(F.size("words"), F.lit(2)).alias("least")), "item_key")
    met = (postings.join(wanted, "term").groupBy("text_key", "item_key")
           .agg(F.max("least").alias("least"), F.collect_list(F.struct("place", "positions")).alias("words"))
           .filter(F.size("words") >= F.col("least")))
    return (met.select("text_key", "item_key", "least", F.inline("words"))
            .select("text_key", "item_key", "least", "place", F.explode("positions").alias("position"))
            .groupBy("text_key", "item_key", (F.col("position") - F.col("place")).alias("shift"))
            .agg(F.max("least").alias("least"), F.collect_set("place").alias("places")))


def phrase_candidates(aligned: DataFrame, size: int = PHRASE_WORDS, slop: int = SLOP) -> DataFrame:
    """Alignments near which a phrase may stand: ``(text_key, item_key, shift)``.

    There, two rare words less than a phrase apart are found at this or any other alignment
    at most ``slop`` words off.
    """
    around = Window.partitionBy("text_key", "item_key").orderBy("shift").rangeBetween(-slop, slop)
    close = F.exists("near", lambda p: F.exists("near", lambda q: (q > p) & (q < p + size)))
    return (aligned.withColumn("near", F.array_distinct(F.flatten(F.collect_list("places").over(around))))
            .filter((F.size("near") >= F.col("least")) & ((F.col("least") == 1) | close))
            .select("text_key", "item_key", "shift"))


def _matches(text: np.ndarray, item: np.ndarray, shift: int, size: int) -> np.ndarray:
    """Positions in ``text`` where a phrase of ``item``, laid at ``shift``, occurs."""
    size = min(size, len(item))
    low, high = max(0, shift), min(len(text), shift + len(item))
    if high - low < size:
        return np.zeros(0, np.int64)
    equal = np.concatenate([[0], np.cumsum(text[low:high] == item[low - shift:high - shift])])
    return low + np.flatnonzero(equal[size:] - equal[:-size] == size)


def _reworded(text: np.ndarray, item: np.ndarray, shift: int, size: int, slop: int = SLOP) -> np.ndarray:
    """Starts in ``item`` of phrases whose words, but for the changes allowed, stand in order near ``shift``."""
    size = min(size, len(item))
    least = size - size // WORDS_A_CHANGE
    at = np.arange(len(item))[:, None] + np.arange(shift - slop, shift + slop + 1)
    same = (text[np.clip(at, 0, len(text) - 1)] == item[:, None]) & (at >= 0) & (at < len(text))
    found = np.concatenate([[0], np.cumsum(same.any(axis=1))])
    starts = np.flatnonzero(found[size:] - found[:-size] >= least)
    if not len(starts):
        return starts
    # Longest common subsequence of each phrase and the text, up to each displacement.
    common = np.zeros((len(starts), 2 * slop + 1), dtype=np.int32)
    for i in range(size):
        longer = common + same[starts + i]
        longer[:, :-1] = np.maximum(longer[:, :-1], common[:, 1:])
        common = np.maximum.accumulate(longer, axis=1)
    return starts[common[:, -1] >= least]


def find_benchmark(docs: DataFrame, benchmark: DataFrame, keep: tuple[str, ...] = ("doc_id",),
                   size: int = PHRASE_WORDS) -> DataFrame:
    """Per document: ``keep`` columns, ``n_words``, ``n_hit``, ``item_ids``, ``hits``, ``n_near`` and ``near_ids``.

    ``item_ids`` are the items (as sorted strings) with a phrase in the text, ``hits`` the
    word ranges ``[start, end)`` that phrases cover, ``n_hit`` the words in them.  ``n_near``
    counts the phrases of items that stand in the text exactly or reworded (one word in
    ``WORDS_A_CHANGE`` changed, the others in order), ``near_ids`` are their items.  Null and
    empty texts have no words; items without words match nothing; a null item id counts as
    an item but is not listed.  Repeated documents get the same result.
    """
    items = checkpointed(item_words(benchmark))
    terms = items.select(F.explode("words").alias("term")).distinct()
    rare = checkpointed(rare_places(items, term_counts(docs, terms), size))
    aligned = alignments(index_terms(docs, rare.select("term").distinct()), items, rare)
    found = (phrase_candidates(aligned, size)
             .groupBy("text_key", "item_key").agg(F.collect_list("shift").alias("shifts"))
             .join(items, "item_key")
             .groupBy("text_key").agg(F.collect_list(F.struct(
                 F.col("item_id").cast("string").alias("item_id"), "shifts", "words")).alias("items")))
    found = checkpointed(found)

    fields = [docs.schema[c] for c in keep]
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in fields]
                       + ["_n_words bigint, _n_hit bigint, _item_ids array<string>, _hits array<array<int>>, "
                          "_n_near bigint, _near_ids array<string>"])

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        hashes, first = _hashes(batch.column("_text"))
        lists = batch.column("_items")
        n_hit, ids, ranges = np.zeros(batch.num_rows, np.int64), [], []
        n_near, near_ids = np.zeros(batch.num_rows, np.int64), []
        for i in range(batch.num_rows):
            own, near, spans = [], [], []
            if lists[i].is_valid:
                text = hashes[first[i]:first[i + 1]]
                cover = np.zeros(len(text) + 1, np.int64)
                for item in lists[i].as_py():
                    words = np.array(item["words"], dtype=np.int64)
                    starts = np.unique(np.concatenate([_matches(text, words, s, size) for s in item["shifts"]]))
                    if len(starts):
                        np.add.at(cover, starts, 1)
                        np.add.at(cover, starts + min(size, len(words)), -1)
                        own.append(item["item_id"])
                    phrases = np.unique(np.concatenate([_reworded(text, words, s, size) for s in item["shifts"]]))
                    if len(phrases):
                        n_near[i] += len(phrases)
                        near.append(item["item_id"])
                hit = np.concatenate([[0], np.cumsum(cover[:-1]) > 0, [0]]).astype(np.int8)
                n_hit[i] = int(hit.sum())
                edges = np.flatnonzero(np.diff(hit))
                spans = edges.reshape(-1, 2).tolist()
            ids.append(sorted({x for x in own if x is not None}))
            near_ids.append(sorted({x for x in near if x is not None}))
            ranges.append(spans)
        return pa.RecordBatch.from_arrays(
            [batch.column(c) for c in keep]
            + [pa.array(np.diff(first)), pa.array(n_hit), pa.array(ids, pa.list_(pa.string())),
               pa.array(ranges, pa.list_(pa.list_(pa.int32()))),
               pa.array(n_near), pa.array(near_ids, pa.list_(pa.string()))],
            names=[*keep, "_n_words", "_n_hit", "_item_ids", "_hits", "_n_near", "_near_ids"])

    d = docs.withColumn("_text_key", text_key()).alias("d")
    joined = (d.join(found.alias("f"), F.col("d._text_key") == F.col("f.text_key"), "left")
              .select(*[F.col(f"d.`{c}`") for c in keep], F.col("d.text").alias("_text"), F.col("f.items").alias("_items")))
    return map_text(joined, run, schema, text="_text").select(
        *[F.col(f"`{c}`") for c in keep],
        *[F.col(f"_{c}").alias(c) for c in ("n_words", "n_hit", "item_ids", "hits", "n_near", "near_ids")])

