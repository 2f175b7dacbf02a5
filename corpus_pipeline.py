"""Prepares a training corpus: the stages that documents go through, in order.

Each stage is a function of (spark, docs, tables_dir) that works on all that the
stage before it kept. run() writes what a stage returns as Parquet to the shared
folder and reads it again for the next one, so a lost executor never costs more
than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from actionlog.llm import decontamination, language, mixing, near_duplicates, queries, repeats
from actionlog.session import shared_dir


def language_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents in none of the languages that labelled documents teach."""
    return language.with_known_language(docs, queries.language_filters(docs))


def near_duplicate_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return near_duplicates.one_of_each_group(docs)


def repeat_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cuts out passages that stand in an earlier document."""
    return repeats.without_repeats(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def decontamination_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that hold passages of the benchmark."""
    return decontamination.without_contaminated(docs, queries.read(spark, tables_dir, "benchmark"))


def mixing_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The texts and parts of texts that the training mix takes, each as often as it does."""
    return mixing.mixed_documents(docs).withColumn("n_chars", F.length("text").cast("bigint"))


STAGES = [
    ("language", language_stage),
    ("near_duplicates", near_duplicate_stage),
    ("repeats", repeat_stage),
    ("decontamination", decontamination_stage),
    ("mixing", mixing_stage),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the documents in tables_dir."""
    docs = queries.read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = shared_dir(spark, f"corpus-{name}")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
