"""The corpus operators applied to the tables of a folder, one function a query."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattflow.llm import (centroid_clusters, decontamination, language_model, near_duplicates, packing, personal_data,
                          quality_classifier, quality_rules, repeated_spans, section_tokens, token_alignment, url_rules)
from wattflow.sources.tables import read_table


def judged_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents keep to the quality thresholds of their language and source?"""
    judged = quality_rules.judge_quality(read_table(spark, folder, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", "base_failed", "kept")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of benchmark items, word by word or reworded, and how many?"""
    found = decontamination.find_benchmark(read_table(spark, folder, "documents"),
                                           read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "n_near",
                        F.size("near_ids").cast("long").alias("n_near_items"))


def repeated_spans_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without spans that repeat earlier text?"""
    left = repeated_spans.drop_repeated_spans(read_table(spark, folder, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where does each part of each document lie in the training sequences?"""
    pieces = packing.pack_documents(read_table(spark, folder, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def line_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many tokens does each document have, whole and line by line?"""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return section_tokens.section_token_counts(section_tokens.with_line_sections(docs))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are copies or near copies of each other?"""
    return near_duplicates.near_duplicate_classes(read_table(spark, folder, "documents"))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages may be used, judged by their urls alone?

    A page's url ends in the id of the document taken from it, which links it to its label.
    """
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    labels = read_table(spark, folder, "labels").select("doc_id", (F.col("quality") == 0).alias("bad"))
    _, path, _ = url_rules.url_parts()
    document = F.regexp_extract(path, r"/([0-9]{1,18})[^/0-9]*/?$", 1)
    known = pages.withColumn("doc_id", document.try_cast("long"))
    return url_rules.judge_urls(pages, known.join(labels, "doc_id").select("url", "bad"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where in each document is personal data, and of what kind?"""
    found = personal_data.find_personal_data(read_table(spark, folder, "documents").select("doc_id", "text"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")

    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    fixed = F.filter("spans", lambda s: s["kind"].isin(*personal_data.KINDS))
    return found.select("doc_id", *[count(kind) for kind in personal_data.KINDS],
                        F.sha2(listed(fixed), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How good and how toxic is each document, judged from labelled ones?"""
    return quality_classifier.score_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """How likely is each document, for a model that learns from six in seven of them?"""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 7 == 2
    return language_model.score_documents(docs.withColumn("held_out", held_out))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How well do the tokens of two vocabularies fit together in each document?"""
    return token_alignment.alignment_measures(read_table(spark, folder, "documents"))


def clustered_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Which of 16 clusters does each embedding belong to, and how tight are they?"""
    found = centroid_clusters.cluster_vectors(read_table(spark, folder, "embeddings"), size=64)
    return found.withColumn("centroid_sha256", F.sha2(F.array_join("centroid", ","), 256)).drop("centroid")
