"""A summary of every event date, kept current as stored files arrive, late ones included.

The store has four tables.  ``files`` names the stored files merged so far.
``amounts`` holds what each file adds to each date, and ``visitors`` the users
of each date.  ``summary`` has the result, one row a date.  All but the first
have a folder for each calendar day, and a merge rewrites only the folders of
days found in its files.

A merge replaces what its files had added and never adds to sums, so a merge
that failed halfway is simply run again.  A file counts as merged once its name
is in ``files``, which is written last.  One merge at a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from actionlog.functions.amounts import exact_sum, total
from actionlog.functions.log_format import STANDARD, LogFormat
from actionlog.operators.files import distinct_lines, upload_epoch, utc_date
from actionlog.operators.validate import verdicts
from actionlog.operators.visitors import calendar_date
from actionlog.session import checkpointed
from actionlog.sources.landing import read_landing, touched_partitions, write_partitions
from actionlog.sources.records import log_records

AMOUNTS = "event_date string, stored_name string, used decimal(38,0), returned decimal(38,0), totalled bigint, sequence_records bigint, day string"
VISITORS = "event_date string, user_id string, day string"
SUMMARY = "event_date string, unique_visitors bigint, total_used bigint, total_returned bigint, sequence_records bigint, day string"


def day_folder(event_date: Column) -> Column:
    """The folder of a date text: its calendar day, or one for all texts that name none."""
    return F.when(calendar_date(event_date).isNotNull(), event_date).otherwise("other")


def _cells(log: DataFrame, log_format: LogFormat) -> DataFrame:
    """Sums by date, stored file and user: one pass over the files, from which both tables follow."""
    judged = verdicts(log_records(log), ("visitor", "daily", "code_dated"), log_format)
    daily = F.col("daily.reject_reason").isNull()
    matched = F.col("code_dated.reject_reason").isNull() & F.col("action_code").contains(log_format.sequence)
    rows = judged.select(
        F.coalesce("event_date", F.lit("")).alias("event_date"), "stored_name",
        F.when(F.col("visitor.reject_reason").isNull(), F.col("user_id")).alias("user_id"),
        F.when(daily, F.col("daily.used")).alias("used"), F.when(daily, F.col("daily.returned")).alias("returned"),
        daily.cast("int").alias("totalled"), F.coalesce(matched, F.lit(False)).cast("int").alias("matched"),
    ).where("user_id is not null or totalled = 1 or matched = 1")
    return rows.groupBy("event_date", "stored_name", "user_id").agg(
        exact_sum("used").alias("used"), exact_sum("returned").alias("returned"),
        F.sum("totalled").alias("totalled"), F.sum("matched").alias("sequence_records"),
    ).withColumn("day", day_folder(F.col("event_date")))


def merge_files(spark: SparkSession, log_batch: DataFrame, store: str, count_repeats: bool = False, log_format: LogFormat = STANDARD) -> None:
    """Merge the stored files of ``log_batch`` (action_log rows) that the store doesn't have yet.

    A line landed twice counts once, or as often as it came with
    ``count_repeats``, which a store keeps to from its first merge on.
    """
    store = store.rstrip("/")
    known = read_landing(spark, f"{store}/files", "stored_name string")
    new = log_batch if known is None else log_batch.join(known, "stored_name", "left_anti")
    names = checkpointed(new.select("stored_name").distinct())
    if names.isEmpty():
        return
    lines = new if count_repeats else distinct_lines(new)
    cells = checkpointed(_cells(lines.select("stored_name", "line_no", "line"), log_format))
    sums = [F.sum(c).alias(c) for c in ("used", "returned", "totalled", "sequence_records")]
    amounts = cells.groupBy("event_date", "stored_name", "day").agg(*sums)
    users = cells.where("user_id is not null").select("event_date", "user_id", "day").distinct()

    stored = read_landing(spark, f"{store}/amounts", AMOUNTS)
    if stored is not None:
        kept = touched_partitions(stored, cells, "day").join(names, "stored_name", "left_anti")
        amounts = amounts.unionByName(kept)
    amounts = checkpointed(amounts.select(*[F.col(c) for c in ("event_date", "stored_name", "used", "returned", "totalled", "sequence_records", "day")]))
    stored = read_landing(spark, f"{store}/visitors", VISITORS)
    if stored is not None:
        users = users.union(touched_partitions(stored, cells, "day").select(*users.columns)).distinct()
    users = checkpointed(users)

    write_partitions(amounts, f"{store}/amounts", by="day")
    write_partitions(users, f"{store}/visitors", by="day")
    per_date = amounts.groupBy("event_date", "day").agg(
        total("used").alias("total_used"), total("returned").alias("total_returned"), F.sum("totalled").alias("totalled"),
        F.sum("sequence_records").alias("sequence_records"),
    )
    visitors = users.groupBy("event_date").agg(F.count(F.lit(1)).alias("unique_visitors"))
    amount = lambda c: F.when(F.col("totalled") > 0, F.col(c)).otherwise(0).alias(c)
    summary = per_date.join(visitors, "event_date", "left").select(
        "event_date", F.coalesce("unique_visitors", F.lit(0)).alias("unique_visitors"), amount("total_used"), amount("total_returned"), "sequence_records", "day"
    )
    write_partitions(summary, f"{store}/summary", by="day")
    names.write.mode("append").parquet(f"{store}/files")


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    rows = read_landing(spark, path, schema)
    return spark.createDataFrame([], schema) if rows is None else rows


def daily_summary(spark: SparkSession, store: str) -> DataFrame:
    """The summary: distinct users, daily totals and records with the sequence of each date text.

    A date is there if any of the three jobs has it; one that lacks it counts
    0.  Columns: event_date, unique_visitors, total_used, total_returned,
    sequence_records.
    """
    return _stored(spark, f"{store.rstrip('/')}/summary", SUMMARY).drop("day")


def total_revisions(spark: SparkSession, store: str) -> DataFrame:
    """How the totals of each date grew with the days on which files were uploaded.

    Takes a store merged with ``count_repeats`` to the totals of
    ``daily_resource_totals``.  Columns: event_date, as_of (the UTC upload day,
    NULL for files without one, which come first), added_used, added_returned,
    total_used, total_returned (up to and including that day).
    """
    amounts = _stored(spark, f"{store.rstrip('/')}/amounts", AMOUNTS).where("totalled > 0")
    added = amounts.groupBy("event_date", utc_date(upload_epoch(F.col("stored_name"))).alias("as_of")).agg(
        exact_sum("used").alias("used"), exact_sum("returned").alias("returned")
    )
    until = Window.partitionBy("event_date").orderBy(F.col("as_of").asc_nulls_first())
    return added.select(
        "event_date", "as_of", F.col("used").try_cast("bigint").alias("added_used"), F.col("returned").try_cast("bigint").alias("added_returned"),
        total("used", until).alias("total_used"), total("returned", until).alias("total_returned"),
    )
