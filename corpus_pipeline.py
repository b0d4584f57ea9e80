"""Prepare the documents of a folder for training: filter, deduplicate, clean and pack.

Each stage takes ``(spark, docs, folder)`` and returns the documents that remain,
with the columns of ``documents``; the last one returns packed token sequences.
``run`` writes each stage's result to the shared storage folder and reads it
back, so a lost executor never repeats more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattflow.llm import decontamination, near_duplicates, packing, personal_data, quality_rules
from wattflow.session import fresh_path
from wattflow.sources.tables import read_table

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that break the quality rules of their language and source."""
    return quality_rules.judge_quality(docs, keep=COLUMNS).filter("kept").select(*COLUMNS)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs.select(*COLUMNS))


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item, word by word or reworded."""
    found = decontamination.find_benchmark(docs, read_table(spark, folder, "benchmark"), keep=COLUMNS)
    return found.filter("n_hit = 0 AND n_near = 0").select(*COLUMNS)


def mask_people(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind; ``n_chars`` follows the new text."""
    masked = personal_data.mask_personal_data(docs.select(*COLUMNS))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into training sequences, neighbours together."""
    return packing.pack_documents(docs)


STAGES = [("quality rules", keep_good), ("near duplicates", keep_one_of_each),
          ("benchmark passages", drop_benchmark_texts), ("personal data", mask_people), ("packing", pack)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = fresh_path(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
