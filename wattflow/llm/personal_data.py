"""Find personal data by fixed forms, and further identifiers by learned contexts.

Emails, ip addresses, card and phone numbers have forms of their own.  Other
identifiers are found by where they stand: occurrences of known ones (seeds)
induce lexical patterns, the words just before them.  Patterns and the strings
they precede form a graph on which Spark spreads trust for some rounds: a pattern
is as good as the share of its strings that are trusted, a string as good as its
best pattern.  Strings behind patterns of high confidence are identifiers, too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattflow.llm.textcols import map_text
from wattflow.session import checkpointed

KINDS = ("email", "ip", "card", "phone")
SECRET = "secret"                  # what learned patterns find
MIN_SUPPORT = 5                    # different trusted strings behind a pattern
MIN_CONFIDENCE = 0.8
ROUNDS = 3

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_STRING = re.compile(r"[0-9A-Za-z_-]{8,}")
# Long hexadecimal strings are keys or tokens wherever they stand: the seeds of secrets.
_SEED = re.compile(r"(?=[0-9a-f]*[0-9])[0-9a-f]{32,}")


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    low, at = 0, text.find("@")
    while at >= 0:
        before = text[low:at]
        start = low + len(before.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        low = domain.end() if domain else at + 1
        at = text.find("@", low)


def _addresses(text: str) -> Iterator[tuple[int, int]]:
    for run in _DOTTED.finditer(text):
        start, parts = run.start(), run.group().split(".")
        for i in range(0, len(parts) - 3, 4):
            four = parts[i:i + 4]
            end = start + sum(map(len, four)) + 3
            if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in four):
                yield start, end
            start = end + 1


def fixed_forms(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of emails, ip addresses, card and phone numbers."""
    found = [("email", *span) for span in _emails(text)]
    if _DIGIT.search(text):
        found += [("ip", *span) for span in _addresses(text)]
        for match in _CARD.finditer(text):
            digits = _digits(match.group()) if match.end() - match.start() >= 12 else ""
            if 12 <= len(digits) <= 19 and _luhn(digits):
                found.append(("card", *match.span()))
        if "+" in text:
            found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m.group())) <= 15]
    return found


def identifier_contexts(text: str) -> list[tuple[int, int, str, str, bool]]:
    """``(start, end, string, pattern, seed)`` of strings with digits that may be identifiers.

    The pattern is what stands before the string, three words at most, in lower case.
    """
    found = []
    if _DIGIT.search(text):
        for match in _STRING.finditer(text):
            string = match.group()
            if _DIGIT.search(string) and not string.isdigit():
                start, end = match.span()
                before = text[max(0, start - 40):start].rsplit("\n", 1)[-1]
                pattern = " ".join(before.lower().split()[-3:])
                found.append((start, end, string, pattern, bool(_SEED.fullmatch(string))))
    return found


def _content_key() -> Column:
    return F.md5(F.coalesce("text", F.lit("")))


def find_candidates(docs: DataFrame) -> DataFrame:
    """``(text_key, kind, start, stop, string, pattern, seed)``; ``kind`` is null for mere candidates."""
    schema = ("text_key string, kind string, start bigint, stop bigint, string string, pattern string, seed boolean")

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for key, text in zip(batch.column("text_key").to_pylist(), batch.column("text").to_pylist()):
            if text:
                rows += [(key, kind, a, b, None, None, None) for kind, a, b in fixed_forms(text)]
                rows += [(key, None, *context) for context in identifier_contexts(text)]
        names = [part.split()[0] for part in schema.split(", ")]
        kinds = [pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.bool_()]
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kinds[i]) for i in range(7)], names=names)

    return map_text(docs.select(_content_key().alias("text_key"), "text"), run, schema).distinct()


def trusted_patterns(candidates: DataFrame, rounds: int = ROUNDS, min_support: int = MIN_SUPPORT,
                     min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Patterns that mostly precede identifiers, as ``(pattern, confidence)``.

    Starts from the seeds; each round scores patterns by their strings and strings by
    their patterns.
    """
    graph = checkpointed(candidates.filter("kind is null and pattern <> ''").groupBy("pattern", "string")
                         .agg(F.max(F.col("seed").cast("double")).alias("trust")))
    trust = graph
    for _ in range(rounds):
        patterns = (trust.groupBy("pattern").agg(F.avg("trust").alias("confidence"), F.sum("trust").alias("support"))
                    .filter((F.col("support") >= min_support) & (F.col("confidence") >= min_confidence))
                    .select("pattern", "confidence"))
        strings = graph.join(patterns, "pattern").groupBy("string").agg(F.max("confidence").alias("spread"))
        trust = checkpointed(graph.join(strings, "string", "left").select(
            "pattern", "string", F.greatest("trust", F.coalesce("spread", F.lit(0.0))).alias("trust")))
    return patterns


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with ``spans``: sorted ``(start, rank, kind, stop)`` of all personal data.

    Offsets count code points, ``stop`` is exclusive.  Kinds are ranked as in ``KINDS``;
    ``secret``, found by learned patterns, comes last.  Null and empty texts have no spans,
    repeated rows have the same ones, no documents give no rows.  A column ``spans`` of
    ``docs`` is replaced.
    """
    candidates = checkpointed(find_candidates(docs))
    fixed = candidates.filter("kind is not null").select("text_key", "kind", "start", "stop")
    learned = (candidates.filter("kind is null").join(trusted_patterns(candidates), "pattern")
               .select("text_key", F.lit(SECRET).alias("kind"), "start", "stop"))
    rank = F.array_position(F.array(*[F.lit(k) for k in (*KINDS, SECRET)]), F.col("kind"))
    spans = (fixed.union(learned).groupBy(F.col("text_key").alias("_key"))
             .agg(F.array_sort(F.collect_list(F.struct("start", rank.alias("rank"), "kind", "stop"))).alias("_spans")))
    none = F.array().cast(spans.schema["_spans"].dataType)
    return (docs.withColumn("_own", _content_key()).join(spans, F.col("_own") == F.col("_key"), "left")
            .withColumn("spans", F.coalesce("_spans", none)).drop("_own", "_key", "_spans"))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with each piece of personal data in ``text`` replaced by its kind, as in ``<email>``.

    Where spans overlap, the first one is replaced and the others up to its end with it.
    """
    start = F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("upto"))

    def step(done: Column, span: Column) -> Column:
        fresh = span["start"] >= done["upto"]
        between = F.substring(F.col("text"), (done["upto"] + 1).cast("int"), (span["start"] - done["upto"]).cast("int"))
        return F.struct(F.when(fresh, F.concat(done["text"], between, F.lit("<"), span["kind"], F.lit(">")))
                        .otherwise(done["text"]).alias("text"),
                        F.greatest(done["upto"], span["stop"]).alias("upto"))

    masked = F.aggregate("spans", start, step, lambda done: F.concat(
        done["text"], F.substring(F.col("text"), (done["upto"] + 1).cast("int"), F.length("text"))))
    found = find_personal_data(docs)
    return found.withColumn("text", F.when(F.size("spans") > 0, masked).otherwise(F.col("text"))).drop("spans")
