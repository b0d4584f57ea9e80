"""Score documents with two classifiers that teach each other (co-training).

One classifier sees only the words of a text, the other only its metadata
(language, source, length).  Both learn from labelled documents; then, for some
rounds, each adds the unlabelled documents it is surest of to the other's
training set.  Their scores are calibrated on labelled documents held out from
training and added as evidence.

Training uses a bounded sample of documents (``SAMPLE`` labelled and as many
unlabelled ones, chosen by a hash of their ids); all documents are scored.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattflow.llm.quality_rules import text_counts
from wattflow.llm.textcols import PUNCTUATION, binary_column, list_values, map_text, mix, words_of

SAMPLE = 12_000
FEATURES = 2**18
ROUNDS = 3
SURE = 0.97                # confidence at which a classifier teaches the other
TARGETS = ("quality", "toxic")
VIEWS = ("words", "metadata")


def _distinct(keys: np.ndarray, row: np.ndarray, n_rows: int) -> pa.ListArray:
    pairs = np.unique(row.astype(np.int64) * FEATURES + keys)
    return binary_column((pairs % FEATURES).astype(np.int32),
                         np.searchsorted(pairs, np.arange(n_rows + 1) * FEATURES), pa.int32())


def view_features(batch: pa.RecordBatch) -> tuple[pa.ListArray, pa.ListArray]:
    """Hashed features of each document: its words and manner of writing; its metadata."""
    words = words_of(batch.column("text"), PUNCTUATION, lower=True)
    keys, row = (words.hashes() >> np.uint64(46)).astype(np.int64), words.row_of()
    counts, every = text_counts(batch.column("text")), np.arange(batch.num_rows)
    size = np.maximum(counts["n_words"], 1)
    for i, name in enumerate(("n_symbols", "n_capitals", "n_echoes", "n_repeat_words")):
        level = np.minimum(np.log2(1 + 100 * counts[name] / size).astype(np.int64), 15)
        keys = np.concatenate([keys, (mix((level + 16 * i).astype(np.uint64)) >> np.uint64(46)).astype(np.int64)])
        row = np.concatenate([row, every])
    length = np.log2(1 + counts["word_chars"]).astype(int)
    meta, owner = [], []
    for name, column in (("lang", batch.column("lang").to_pylist()), ("source", batch.column("source").to_pylist()),
                         ("length", length.tolist())):
        texts = words_of(pa.array([f"{name}={value}".replace(" ", "_") or "-" for value in column]))
        meta.append((texts.hashes() >> np.uint64(46)).astype(np.int64))
        owner.append(texts.row_of())
    return _distinct(keys, row, batch.num_rows), _distinct(np.concatenate(meta), np.concatenate(owner), batch.num_rows)


@dataclass
class Rows:
    """Binary features of some documents, row after row."""

    keys: np.ndarray
    first: np.ndarray

    def pick(self, rows: np.ndarray) -> Rows:
        n = np.diff(self.first)[rows]
        upto = np.concatenate([[0], np.cumsum(n)])
        return Rows(self.keys[np.repeat(self.first[rows] - upto[:-1], n) + np.arange(upto[-1])], upto)

    def sums(self, weights: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0.0], np.cumsum(weights[self.keys])])
        return total[self.first[1:]] - total[self.first[:-1]]


def _probability(score: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(score, -30, 30)))


def fit_logistic(rows: Rows, label: np.ndarray, steps: int = 150, telling: float = 6.0) -> tuple[np.ndarray, float]:
    """Weights and bias over the features that differ clearly between the classes.

    ``telling`` is the least number of standard deviations by which a feature's count among
    positive documents is off its expectation.  Features of a few documents only are left
    out: they tell copies of one text apart, not classes.
    """
    n, share = len(label), float(np.clip(label.mean(), 1e-4, 1 - 1e-4))
    row = np.repeat(np.arange(n), np.diff(rows.first))
    seen = np.bincount(rows.keys, minlength=FEATURES)
    positive = np.bincount(rows.keys, label[row], minlength=FEATURES)
    spread = np.sqrt(np.maximum(seen * share * (1 - share), 1e-9))
    used = (seen >= max(8, 0.002 * n)) & (np.abs(positive - seen * share) >= telling * spread)
    kept = used[rows.keys]
    keys, row = rows.keys[kept], row[kept]
    weights, bias = np.zeros(FEATURES), float(np.log(share / (1 - share)))
    history, bias_history = np.full(FEATURES, 1e-6), 1e-6
    for _ in range(steps):                                           # Adagrad on the whole sample
        wrong = _probability(np.bincount(row, weights[keys], minlength=n) + bias) - label
        slope = np.bincount(keys, wrong[row], minlength=FEATURES) / n + 1e-5 * weights
        history += slope**2
        weights -= 0.5 * slope / np.sqrt(history) * used
        bias_history += wrong.mean() ** 2
        bias -= 0.1 * wrong.mean() / np.sqrt(bias_history)
    return weights, bias


def _calibrate(score: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn scores into log odds (Platt scaling)."""
    share = float(np.clip(label.mean(), 1e-3, 1 - 1e-3))
    if score.std() < 1e-9:
        return 0.0, float(np.log(share / (1 - share)))
    center, scale = score.mean(), score.std()
    x = (score - center) / scale
    design, beta = np.stack([x, np.ones_like(x)], axis=1), np.array([0.0, np.log(share / (1 - share))])
    for _ in range(25):                                              # Newton steps, slightly damped
        p = _probability(design @ beta)
        hessian = design.T @ (design * (p * (1 - p) + 1e-6)[:, None]) + 1e-2 * np.eye(2)
        beta -= np.linalg.solve(hessian, design.T @ (p - label) + 1e-2 * beta * np.array([1, 0]))
    return float(beta[0] / scale), float(beta[1] - beta[0] * center / scale)


def co_train(known: dict[str, Rows], label: np.ndarray, pool: dict[str, Rows], rounds: int = ROUNDS) -> dict:
    """Weights of both views and how to combine them, for one target.

    Without examples of both classes, every document gets the share of the one there is.
    """
    prior = float((label.sum() + 1) / (len(label) + 2))
    model = {"prior": float(np.log(prior / (1 - prior))), "views": {}}
    if len(np.unique(label)) < 2:
        return model
    held = np.arange(len(label)) % 4 == 3
    train = np.flatnonzero(~held)
    n_pool = len(pool["words"].first) - 1
    taught = {view: (np.zeros(0, np.int64), np.zeros(0)) for view in VIEWS}
    for turn in range(rounds):
        sure = {}
        for view in VIEWS:
            more, guess = taught[view]
            a, b = known[view].pick(train), pool[view].pick(more)
            rows = Rows(np.concatenate([a.keys, b.keys]), np.concatenate([a.first, a.first[-1] + b.first[1:]]))
            weights, bias = fit_logistic(rows, np.concatenate([label[train], guess]))
            slope, offset = _calibrate(known[view].sums(weights)[held], label[held])
            model["views"][view] = (weights, slope, offset)
            if turn + 1 < rounds and n_pool:
                p = _probability(slope * pool[view].sums(weights) + offset)
                confident = np.flatnonzero((p > SURE) | (p < 1 - SURE))
                # As many of each class as the labels have, the surest first.
                yes, no = confident[p[confident] > 0.5], confident[p[confident] < 0.5]
                most = int(min(len(yes) / label.mean(), len(no) / (1 - label.mean())))
                yes = yes[np.argsort(-p[yes], kind="stable")][:round(most * label.mean())]
                no = no[np.argsort(p[no], kind="stable")][:round(most * (1 - label.mean()))]
                sure[view] = (np.concatenate([yes, no]), np.concatenate([np.ones(len(yes)), np.zeros(len(no))]))
        if sure:
            taught = {"words": sure["metadata"], "metadata": sure["words"]}
    return model


def _score(model: dict, views: dict[str, Rows], n: int) -> np.ndarray:
    evidence = np.full(n, model["prior"])
    for view, (weights, slope, offset) in model["views"].items():
        evidence += slope * views[view].sums(weights) + offset - model["prior"]
    return _probability(evidence)


def _sample(docs: DataFrame, size: int) -> tuple[dict[str, Rows], dict[str, np.ndarray]]:
    """Features of about ``size`` documents on the driver (a few hundred numbers each)."""
    total = docs.count()
    share = min(1.0, size / max(total, 1))
    chosen = docs.filter(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000)) < int(share * 1_000_000))

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), *(batch.column(t) for t in TARGETS), *view_features(batch)],
                                          names=["doc_id", *TARGETS, *VIEWS])

    table = map_text(chosen, run, "doc_id bigint, quality double, toxic double, words array<int>, metadata array<int>").toArrow()
    table = table.sort_by("doc_id").combine_chunks()
    columns = {c: table.column(c).combine_chunks() if table.num_rows else pa.array([], table.schema.field(c).type)
               for c in (*TARGETS, *VIEWS)}
    return ({v: Rows(*list_values(columns[v])) for v in VIEWS},
            {t: columns[t].to_numpy(zero_copy_only=False) for t in TARGETS})


def score_documents(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """``(doc_id, quality, toxicity, kept)`` for each document.

    ``labels`` holds ``(doc_id, quality, toxic)`` with 0 or 1; rows with nulls are not used,
    and of repeated ids one counts.  ``kept`` documents are probably good and not toxic.
    Null texts count as empty, null languages and sources as values of their own.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", "lang", "source")
    known = (labels.groupBy(F.col("doc_id").cast("long").alias("doc_id"))
             .agg(*[F.max(F.col(t).cast("double")).alias(t) for t in TARGETS]).dropna())
    nothing = [F.lit(None).cast("double").alias(t) for t in TARGETS]
    examples, answers = _sample(docs.join(known, "doc_id"), sample)
    pool, _ = _sample(docs.join(known, "doc_id", "left_anti").select("*", *nothing), sample)
    models = {t: co_train(examples, answers[t], pool) for t in TARGETS}
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        views = {v: Rows(*list_values(column)) for v, column in zip(VIEWS, view_features(batch))}
        quality, toxicity = (_score(shared.value[t], views, batch.num_rows) for t in TARGETS)
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(quality), pa.array(toxicity), pa.array((quality >= 0.5) & (toxicity < 0.5))],
            names=["doc_id", "quality", "toxicity", "kept"])

    return map_text(docs, run, "doc_id bigint, quality double, toxicity double, kept boolean")
