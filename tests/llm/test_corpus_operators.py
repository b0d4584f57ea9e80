"""Corpus operators on small made-up tables, compared with plain Python over the same rows."""

from __future__ import annotations

import collections
import os
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wattflow.llm import (decontamination, language_model, near_duplicates, packing, personal_data,
                          quality_classifier, quality_rules, recurrent, repeated_spans, section_tokens, tokens,
                          url_rules)

BASE = " ".join(f"word{i % 37}x{i % 11}" for i in range(60))
# Made up for the test: copies, shared passages, odd blanks, long and empty texts, repeated rows and null ids.
TEXTS = [(1, BASE), (2, BASE), (3, BASE + " tail"), (4, "start of another text " + BASE[:260] + " and its end"), (5, None), (6, ""),
         (7, " \t\n"), (8, "a"), (8, "a"), (None, BASE[40:300]), (9, "same " * 60), (10, "é è ü  x\n\nline\nline\n" * 4),
         (11, "long " + " ".join(map(str, range(4000))))]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_words string"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, None if i == 3 else "en", "s", 0, "clash") for i, t in TEXTS], SCHEMA)


def words(text, pattern=r"[^\x20\x09-\x0D]+"):
    return re.findall(pattern, text or "")


def test_quality_counts(docs):
    for r in quality_rules.judge_quality(docs, keep=("text",)).collect():
        w = words(r.text)
        grams = collections.Counter(tuple(w[i:i + 8]) for i in range(len(w) - 7))
        covered = {j for i in range(len(w) - 7) if grams[tuple(w[i:i + 8])] > 1 for j in range(i, i + 8)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(w), sum(map(len, w)), len(covered))
        assert r.kept <= (len(w) >= 20)


def test_near_duplicates_form_classes(docs):
    found = {r.doc_id: (r.class_id, r.class_size) for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert found[1] == found[2] == found[3] == (1, 3)
    assert found[5] == (5, 1) and found[6] == (6, 1) and found[8] == (8, 2)
    kept = [r.doc_id for r in near_duplicates.drop_near_duplicates(docs).collect()]
    assert kept.count(8) == 1 and 1 in kept and 2 not in kept and {5, 6, 7} <= set(kept)


def test_signature_estimates_weighted_similarity():
    a, b = {i: 1 + i % 5 for i in range(200)}, {i: 1 + i % 4 for i in range(30, 220)}
    grams = [np.repeat(near_duplicates.mix(np.array(list(x), np.uint64) + np.uint64(1)), list(x.values())) for x in (a, b)]
    s = near_duplicates.signatures(np.concatenate(grams), np.repeat([0, 1], [len(g) for g in grams]), 2, 8000)
    exact = (sum(min(a.get(k, 0), b.get(k, 0)) for k in a | b) / sum(max(a.get(k, 0), b.get(k, 0)) for k in a | b))
    assert abs((s[0] == s[1]).mean() - exact) < 0.03


def test_repeated_spans_match_a_plain_search(docs):
    rows = [(i if i is not None else 2**63 - 1, words(t)) for i, t in TEXTS]
    first = {}
    for i, w in rows:
        for k in range(len(w) - 19):
            g = tuple(w[k:k + 20])
            first[g] = min(first.get(g, (i, k)), (i, k))
    want = []
    for i, w in rows:
        gone = {j for k in range(len(w) - 19) if first[tuple(w[k:k + 20])] < (i, k) for j in range(k, k + 20)}
        want.append((i, len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone)))
    got = [(r.doc_id if r.doc_id is not None else 2**63 - 1, r.n_words, r.n_removed, r.kept_text)
           for r in repeated_spans.drop_repeated_spans(docs).collect()]
    assert sorted(got) == sorted(want)


def test_benchmark_phrases(spark, docs):
    items = spark.createDataFrame([(1, BASE[:200]), (2, "another TEXT"), (3, None), (4, "not there at all")], "item_id long, text string")
    found = collections.defaultdict(list)
    for r in decontamination.find_benchmark(docs, items).collect():
        found[r.doc_id].append((r.item_ids, r.n_hit))
    assert found[1][0][0] == ["1"] and found[1][0][1] >= len(BASE[:200].split()) - 1
    assert found[4][0][0] == ["1", "2"]
    assert found[5] == [([], 0)] and found[11] == [([], 0)]


def test_benchmark_phrases_reworded(spark):
    # Made up for the test: passages with every tenth word changed, dropped or preceded by a new one.
    item = [f"term{i}" for i in range(40)]
    changed = ["other" if i % 10 == 4 else w for i, w in enumerate(item)]
    dropped = [w for i, w in enumerate(item) if i % 10 != 4]
    longer = [x for i, w in enumerate(item) for x in (["new", w] if i % 10 == 4 else [w])]
    texts = [changed, dropped, longer, item, item[::-1], item[::3], item[:5] + ["far"] * 30 + item[5:10]]
    docs = spark.createDataFrame([(i, "so it began " + " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    for rows in (docs, docs.filter("doc_id = 0")):         # with and without the changed words elsewhere
        items = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
        found = {r.doc_id: (r.n_hit, r.near_ids) for r in decontamination.find_benchmark(rows, items).collect()}
        assert found[0] == (0, ["7"])
    found = {r.doc_id: (r.n_hit, r.near_ids) for r in decontamination.find_benchmark(docs, items).collect()}
    assert found == {0: (0, ["7"]), 1: (0, ["7"]), 2: (30, ["7"]), 3: (40, ["7"]), 4: (0, []), 5: (0, []), 6: (0, [])}


def test_personal_data_by_form_and_context(spark):
    # Made up for the test: none of these identifiers is real.
    keys = [f"{i:040x}".replace("0", "a", 3) for i in range(10**15, 10**15 + 8)]
    rows = [(i, f'my token = "{k}" here') for i, k in enumerate(keys)]
    rows += [(50, 'my token = "Zx81-kk20-QQ" here'), (51, "write to a.b@c.example or 10.0.0.1, card 4111 1111 1111 1111, +1 (234) 555-1234"), (52, None)]
    found = {r.doc_id: [(s.kind, r.text[s.start:s.stop]) for s in r.spans]
             for r in personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[50] == [("secret", "Zx81-kk20-QQ")]
    assert found[51] == [("email", "a.b@c.example"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (234) 555-1234")]
    assert found[52] == []
    masked = personal_data.mask_personal_data(spark.createDataFrame(rows[-2:], "doc_id long, text string")).collect()
    assert [r.text for r in masked] == ["write to <email> or <ip>, card <card>, <phone>", None]


def test_column_tokens_equal_the_library():
    vocabulary = tokens.vocabulary_text()
    library = Tokenizer.from_str(vocabulary)
    texts = [t for _, t in TEXTS] + ["a  b \n\n c", "don't <|endoftext|> x", "　 y\r\n", "x\x1c y"]
    got = tokens.ColumnTokenizer(vocabulary).encode(pa.array(texts))
    for i, text in enumerate(texts):
        assert got.ids[got.first[i]:got.first[i + 1]].tolist() == library.encode(text or "", add_special_tokens=False).ids


def test_packing_uses_each_token_once(docs):
    library, pieces = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], tokens.VOCABULARY)), collections.defaultdict(list)
    windows = collections.defaultdict(int)
    for r in packing.pack_documents(docs).collect():
        pieces[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
        windows[r.sequence_id] += r.length
    assert max(windows.values()) <= packing.WINDOW
    for i, text in TEXTS:
        if i != 8:
            joined = [x for _, ids in sorted(pieces[i]) for x in ids]
            assert joined == library.encode(text or "", add_special_tokens=False).ids + [packing.END_ID]


def test_packing_fills_windows_with_related_short_documents():
    rng, topics, size = np.random.default_rng(5), 4, 50
    topic = rng.permutation(np.repeat(np.arange(topics), 40))
    ids = np.concatenate([np.concatenate([rng.integers(0, 20, 20), 100 * (t + 1) + rng.integers(0, 40, size - 20)]) for t in topic])
    found = collections.defaultdict(set)
    for doc, _, _, sequence, _ in packing.pack(ids, np.arange(len(topic) + 1) * size, window=40 * size):
        found[sequence].add(int(topic[doc]))
    assert sorted(map(sorted, found.values())) == [[t] for t in range(topics)]


def test_section_tokens_add_up(docs):
    for r in section_tokens.section_token_counts(section_tokens.with_line_sections(docs.select("doc_id", "text"))).collect():
        assert sum(r.section_tokens) == r.n_tokens


def test_network_gradient():
    rng, weights = np.random.default_rng(1), recurrent.initial_weights().astype(np.float64) * 3
    inputs, targets, state = rng.integers(0, 1056, (4, 3)), rng.integers(0, 1056, (4, 3)), rng.normal(0, 0.3, (3, recurrent.HIDDEN))
    _, slope, _ = recurrent.window_gradient(weights, inputs, targets, state)
    for i in np.argsort(-abs(slope))[::211][:12]:
        step = np.zeros_like(weights)
        step[i] = 1e-5
        up, down = (recurrent.window_gradient(weights + s, inputs, targets, state)[0] for s in (step, -step))
        assert abs((up - down) / 2e-5 - slope[i]) < 1e-6


def test_language_model_scores_every_row(spark, docs):
    marked = docs.selectExpr("doc_id", "text", "coalesce(doc_id % 3 = 0, false) as held_out")
    rows = language_model.score_documents(marked).collect()
    assert len(rows) == len(TEXTS)
    assert all(r.n_tokens == len(words(dict(TEXTS)[r.doc_id])) + 1 and r.score < 0 for r in rows)


def test_network_learns_from_every_training_document_in_turns(spark):
    rows = [(i, f"w{i} " * 40, False) for i in range(8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")
    frequent = np.unique(language_model.word_codes(pa.array([t for _, t, _ in rows]))[0])
    whole = language_model.train_network(docs, frequent)
    for i in range(3):
        assert not np.allclose(whole, language_model.train_network(docs.filter(f"doc_id <> {i}"), frequent))
    assert not np.allclose(whole, language_model.train_network(docs, frequent, passes=1))


def test_url_rules_and_mined_rules(spark):
    urls = ["http://A.net/x", "https://www.example.net/en/1", "http://example.com/de/?q", "http://example.com/en/", "x", None, "http://bad.example.io/buy/now"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    labels = spark.createDataFrame([(f"http://{'bad' if i % 2 else 'good'}.example.io/{'buy' if i % 2 else 'read'}/{i}", bool(i % 2))
                                    for i in range(200)], "url string, bad boolean")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judge_urls(pages, labels).collect()}
    assert got == {0: ("a.net", "/x", "net/", "block"), 1: ("www.example.net", "/en/1", "example.net/en/", "allow"),
                   2: ("example.com", "/de/", "example.com/de/", "block"), 3: ("example.com", "/en/", None, "allow"),
                   4: ("", "", None, "allow"), 5: ("", "", None, "allow"), 6: ("bad.example.io", "/buy/now", None, "block")}


def test_classifier_finds_toxic_and_poor_texts(spark):
    rng = np.random.default_rng(3)
    rows, labels = [], []
    for i in range(600):
        text = [f"w{k}" for k in rng.integers(0, 80, 40)]
        toxic, poor = i % 5 == 0, i % 7 == 0
        text[7] = "vile" if toxic else text[7]
        rows.append((i, " ".join(w + "%%%" if poor else w for w in text), "en", "s"))
        labels.append((i, int(not poor), int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    known = spark.createDataFrame(labels[:400], "doc_id long, quality int, toxic int")
    scored = {r.doc_id: r.kept for r in quality_classifier.score_documents(docs, known).collect()}
    assert np.mean([scored[i] == (i % 5 > 0 and i % 7 > 0) for i in range(400, 600)]) > 0.95


def test_columns_named_like_inner_ones(spark, docs):
    names = ("spans", "component", "node", "class", "first_id", "text_key", "kind", "items")
    clash = docs.select("*", *[F.lit(f"own {n}").alias(n) for n in names])
    own = {n: f"own {n}" for n in names}
    for r in near_duplicates.drop_near_duplicates(clash).collect():
        assert {n: r[n] for n in names} == own
    items = spark.createDataFrame([("a", BASE)], "item_id string, text string")
    found = decontamination.find_benchmark(clash, items, keep=("doc_id", *names)).collect()
    assert len(found) == len(TEXTS) and all({n: r[n] for n in names} == own for r in found)
    for r in personal_data.find_personal_data(clash).collect():
        assert r.spans == [] and r.component == "own component"


def test_empty_tables(docs):
    none = docs.limit(0)
    assert quality_rules.judge_quality(none).count() == 0
    assert near_duplicates.near_duplicate_classes(none).count() == 0
    assert repeated_spans.drop_repeated_spans(none).count() == 0
    assert personal_data.find_personal_data(none).count() == 0
    assert packing.pack_documents(none).count() == 0
    assert language_model.score_documents(none.selectExpr("doc_id", "text", "true as held_out")).count() == 0
