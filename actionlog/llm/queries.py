"""Each operator applied to its whole table: functions of (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from actionlog.llm import archives, decontamination, filter_audit, language, licenses, main_text, mixing, near_duplicates, quality, repeats, secret_scan, vector_search
from actionlog.session import shared_dir


def read(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{table}.parquet")


def remainder(doc_id: str, parts: int):
    """Deals documents to parts by the CRC-32 of their id as text, for held-out rows."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % parts


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold passages of the benchmark's items, and how much of them."""
    index = decontamination.write_index(read(spark, tables_dir, "documents"), shared_dir(spark, "postings"))
    rows = decontamination.search_index(index, read(spark, tables_dir, "benchmark"))
    return rows.select(
        "doc_id", "found.n_words", "found.n_hit",
        F.size("found.item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "found.item_ids"), 256).alias("items_sha256"),
        decontamination.is_contaminated("found").alias("contaminated"),
    )


def language_filters(documents: DataFrame) -> language.LanguageFilters:
    """Filters learned from three quarters of the documents; the rest is held out."""
    return language.learn_filters(documents.where(remainder("doc_id", 4) != 2))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, with filters learned from those not held out."""
    documents = read(spark, tables_dir, "documents")
    rows = language.identify(documents.select("doc_id", "text"), language_filters(documents), "found")
    return rows.select("doc_id", (remainder("doc_id", 4) == 2).alias("held_out"), F.col("found.lang").alias("lang_pred"), "found.score")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix with target weights by source takes."""
    return mixing.mix(read(spark, tables_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents linked by similar sets of five-word shingles."""
    return near_duplicates.similarity_groups(read(spark, tables_dir, "documents"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages of 20 words that stand earlier."""
    documents = read(spark, tables_dir, "documents").select("doc_id", "text")
    rows = repeats.repeated_passages(documents, "found")
    return rows.select("doc_id", "found.n_words", "found.n_removed", F.sha2(repeats.single_spaced("found.text"), 256).alias("kept_sha256"))


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all pages to web archives in the shared folder and reads the records back."""
    index = archives.write_bundles(read(spark, tables_dir, "pages"), shared_dir(spark, "archives"))
    return archives.read_bundles(index, payloads=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def text_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, learned without the labels of the third held out."""
    documents = read(spark, tables_dir, "documents").select("doc_id", "text")
    model = quality.learn_quality(*(x.where(remainder("doc_id", 3) != 1) for x in (documents, read(spark, tables_dir, "labels"))))
    rows = quality.quality_scores(documents, model, "found")
    return rows.select("doc_id", (remainder("doc_id", 3) == 1).alias("held_out"), "found.score", (F.col("found.score") >= 0.5).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    vectors = read(spark, tables_dir, "embeddings")
    return vector_search.nearest(vectors, vectors.where("vec_id % 50 = 0"))


def license_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are a known licence as a whole, or state one in a line."""
    return licenses.license_matches(read(spark, tables_dir, "documents"), licenses.known_licenses(spark))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return main_text.main_text(read(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("bigint"))


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document holds passwords, keys or tokens.

    The digest covers the kinds found by pattern alone; spans lists all kinds.
    """
    rows = secret_scan.find_secrets(read(spark, tables_dir, "documents").select("doc_id", "text"), "found", keep_text=False)
    plain = F.filter("found.spans", lambda s: s["kind"].isin("assign", "access", "hex"))
    count = lambda kind: F.size(F.filter("found.spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    return rows.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed(plain), 256).alias("base_sha256"), listed(F.col("found.spans")).alias("spans"))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each of five filters removes from each language, for every order in which they can run."""
    faults = filter_audit.text_faults(read(spark, tables_dir, "documents").select("doc_id", "lang", "text"))
    labels = read(spark, tables_dir, "labels").groupBy(F.col("doc_id").alias("_doc_id")).agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    rows = faults.join(labels, F.col("doc_id") == F.col("_doc_id"), "left")
    losses = {"good_lost": F.col("good"), "toxic_lost": F.col("toxic")}
    return filter_audit.filter_orders(rows, "lang", {name: F.col(name) for name in "ABCDE"}, losses)
