"""The corpus queries over a whole folder, against plain Python versions of what they promise, and the pipeline."""

from __future__ import annotations

import collections
import hashlib
import itertools
import math
import re
import zlib

import pandas as pd
import pytest

import corpus_pipeline
from tests.conftest import data_folder
from wattflow.llm import queries
from wattflow.session import checkpointed

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
FORMS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


@pytest.fixture(scope="module")
def folder():
    return data_folder("sf0.001")


@pytest.fixture(scope="module")
def texts(folder):
    docs = pd.read_parquet(f"{folder}/documents.parquet").sort_values("doc_id")
    return {int(i): t or "" for i, t in zip(docs.doc_id, docs.text)}


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def by_id(df):
    rows = df.collect()
    found = {r[0]: r for r in rows}
    assert len(found) == len(rows)
    return found


def covered(tokens, size, is_hit):
    """Places of all words inside a window of ``size`` words that ``is_hit`` accepts."""
    return {j for i in range(len(tokens) - size + 1) if is_hit(tuple(tokens[i:i + size])) for j in range(i, i + size)}


def test_urls_follow_the_longest_fitting_rule(spark, folder):
    found = by_id(queries.judged_urls(spark, folder))
    pages = pd.read_parquet(f"{folder}/pages.parquet", columns=["page_id", "url"])
    assert len(found) == len(pages)
    for page, url in zip(pages.page_id, pages.url):
        host, path = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "").groups() if "://" in (url or "") else ("", "")
        host = lower(host)
        fits = [r for r in RULES if f".{host}".endswith("." + r.split("/")[0]) and path.startswith(r[r.index("/"):])]
        r, rule = found[page], max(fits, key=len, default=None)
        assert (r["host"], r["path"], r["rule"]) == (host, path, rule)
        assert r["verdict"] == RULES[rule] if rule else r["verdict"] in ("allow", "block")


def test_quality_counts(spark, folder, texts):
    found = by_id(queries.judged_quality(spark, folder))
    assert found.keys() == texts.keys()
    for i, text in texts.items():
        w, lines = words(text), text.split("\n")
        grams = collections.Counter(tuple(w[j:j + 8]) for j in range(len(w) - 7))
        repeats, seen = len(covered(w, 8, lambda g: grams[g] > 1)), collections.Counter(x for x in lines if words(x))
        failed = len(w) < 20 or 100 * repeats > 30 * len(w)
        assert tuple(found[i])[1:7] == (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)),
                                        sum(seen.values()) - len(seen), repeats, failed)
        assert not (failed and found[i].kept)


def test_repeated_spans(spark, folder, texts):
    found, seen = by_id(queries.repeated_spans_removed(spark, folder)), set()
    for i, text in texts.items():
        w = words(text)
        gone = covered(w, 20, lambda g: g in seen or seen.add(g))
        left = " ".join(x for j, x in enumerate(w) if j not in gone)
        assert tuple(found[i]) == (i, len(w), len(gone), sha(left))


def test_benchmark_passages(spark, folder, texts):
    def terms(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text or ""))
    items = pd.read_parquet(f"{folder}/benchmark.parquet")
    owners = collections.defaultdict(set)
    for item, text in zip(items.item_id, items.text):
        t = terms(text)
        for j in range(max(1, len(t) - 9) if t else 0):
            owners[tuple(t[j:j + 10])].add(str(item))
    found = by_id(queries.benchmark_passages(spark, folder))
    for i, text in texts.items():
        t, hit = terms(text), set()
        for size in {len(w) for w in owners}:
            hit |= covered(t, size, lambda g: g in owners)
        ids = sorted(set().union(*(owners.get(tuple(t[j:j + size]), ()) for size in {len(w) for w in owners}
                                   for j in range(len(t) - size + 1))))
        assert tuple(found[i])[:6] == (i, len(t), len(hit), len(ids), sha(",".join(ids)), bool(hit))


def is_personal(kind, match):
    digits = [int(x) for x in re.sub("[^0-9]", "", match)]
    if kind == "ip":
        return all(int(x) <= 255 for x in match.split("."))
    if kind == "card":
        double = [sum(divmod(2 * d, 10)) for d in digits[-2::-2]]
        return 12 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(double)) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def test_personal_data_of_fixed_form(spark, folder, texts):
    found = by_id(queries.personal_data_spans(spark, folder))
    for i, text in texts.items():
        spans = [(m.start(), n, f"{kind}:{m.start()}:{m.end()}") for n, (kind, form) in enumerate(FORMS.items())
                 for m in re.finditer(form, text) if is_personal(kind, m[0])]
        listed = [s for *_, s in sorted(spans)]
        assert found[i].base_sha256 == sha(",".join(listed))
        assert set(listed) <= set(found[i].spans.split(",")) | {""}


def test_likelihood_by_counts(spark, folder, texts):
    tokens = {i: [*words(lower(text)), None] for i, text in texts.items()}
    held_out = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in texts}
    counts = collections.Counter(itertools.chain.from_iterable(t for i, t in tokens.items() if not held_out[i]))
    total, below = sum(counts.values()), math.log10(sum(counts.values()) + len(counts) + 1)
    for i, r in by_id(queries.document_likelihoods(spark, folder)).items():
        t = tokens[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held_out[i], len(t), sum(x in counts for x in t), total)
        assert r.base_score == pytest.approx(sum(math.log10(counts[x] + 1) - below for x in t), rel=1e-9)
        assert math.isfinite(r.score) and r.score < 0


def similar_pairs(texts):
    """All pairs of texts whose shingles of five words overlap to 0.8 or more, counting repeats."""
    grams = {i: collections.Counter(zip(*(words(t)[k:] for k in range(5)))) for i, t in texts.items()}
    sizes = {i: g.total() for i, g in grams.items()}
    return [(a, b) for a, b in itertools.combinations([i for i in texts if sizes[i]], 2)
            if min(sizes[a], sizes[b]) >= 0.8 * max(sizes[a], sizes[b])
            and (both := (grams[a] & grams[b]).total()) >= 0.8 * (sizes[a] + sizes[b] - both)]


def test_similar_texts_share_a_class(spark, folder, texts):
    pairs = similar_pairs(texts)
    classes = {i: r.class_id for i, r in by_id(queries.near_duplicate_classes(spark, folder)).items()}
    assert classes.keys() == texts.keys() and pairs
    assert sum(classes[a] == classes[b] for a, b in pairs) >= 0.95 * len(pairs)


def test_pipeline_stages_take_effect(spark, folder, texts):
    docs, left = spark.read.parquet(f"{folder}/documents.parquet"), [set(texts)]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = checkpointed(stage(spark, docs, folder))
        assert docs.columns == list(corpus_pipeline.COLUMNS)
        left.append({r.doc_id for r in docs.select("doc_id").collect()})
        assert left[-1] <= left[-2], name
    assert len(left[1]) < len(left[0]) and len(left[2]) < len(left[1]) and left[4] == left[3]
    kept = {r.doc_id: r.text for r in docs.collect()}
    assert not any(re.search(FORMS["email"], t) for t in kept.values())
    assert len(similar_pairs({i: texts[i] for i in kept})) <= 1
    pieces = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in pieces} == set(kept)
