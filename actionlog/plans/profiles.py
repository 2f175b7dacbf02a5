"""A per-user profile table maintained by merging batches of stored files.

A merge writes a run: one row for each user in the files that are not merged
yet, folded with the runs before it whose place its number takes over (merge 6
covers merges 5 and 6, merge 8 all eight).  So a user's row is rewritten as often
as the number of merges has binary digits, and not with each merge, and a reader
folds as many runs at most.  A merge counts once its number is appended to
``versions``, so one that fails halfway changes nothing, a batch merged twice
changes nothing, and the order of batches does not matter.  Runs that later ones
cover stay where they are until whoever owns the folder removes them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from actionlog.functions.amounts import exact_sum
from actionlog.operators.aggregates import hourly_accepted
from actionlog.operators.files import distinct_lines
from actionlog.operators.visitors import calendar_date
from actionlog.sources.landing import read_landing
from actionlog.sources.records import log_records

CLOCK = "^[0-9]{2}:[0-9]{2}:[0-9]{2}\\z"
PROFILE = "user_id string, first_seen timestamp_ntz, last_seen timestamp_ntz, records bigint, days array<string>, total_used decimal(38,0)"


def _stamp(date, time):
    """Date and clock texts as a timestamp without zone; NULL unless both are real."""
    text = F.concat_ws(" ", date, time)
    parts = [F.substring(text, start, n).cast("int") for start, n in ((1, 4), (6, 2), (9, 2), (12, 2), (15, 2), (18, 2))]
    real = calendar_date(date).isNotNull() & time.rlike(CLOCK) & parts[3].between(0, 23) & parts[4].between(0, 59) & parts[5].between(0, 59)
    return F.when(real, F.try_make_timestamp_ntz(*parts))


def _batch_profiles(log_batch: DataFrame) -> DataFrame:
    lines = distinct_lines(log_batch).select("stored_name", "line_no", "line")
    v = hourly_accepted(log_records(lines), ("user_id", "event_date", "event_time", "used"))
    v = v.select("user_id", "event_date", _stamp(F.col("event_date"), F.col("event_time")).alias("seen"), "used")
    return v.where("user_id <> '' and seen is not null").groupBy("user_id").agg(
        F.min("seen").alias("first_seen"),
        F.max("seen").alias("last_seen"),
        F.count(F.lit(1)).alias("records"),
        F.collect_set("event_date").alias("days"),
        exact_sum("used").alias("total_used"),
    )


def _folded(profiles: DataFrame) -> DataFrame:
    return profiles.groupBy("user_id").agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("records").alias("records"),
        F.array_distinct(F.flatten(F.collect_list("days"))).alias("days"),
        exact_sum("total_used").alias("total_used"),
    )


def _current(spark: SparkSession, store: str) -> int:
    versions = read_landing(spark, f"{store}/versions", "version int")
    return (versions.agg(F.max("version")).first()[0] or 0) if versions is not None else 0


def runs_until(merge: int) -> list[int]:
    """The runs that together cover all merges up to this one, latest first."""
    runs = []
    while merge:
        runs.append(merge)
        merge &= merge - 1
    return runs


def _read(spark: SparkSession, store: str, runs: list[int], name: str, schema: str) -> DataFrame:
    parts = [spark.read.schema(schema).parquet(f"{store}/{name}-{run}") for run in runs]
    return reduce(DataFrame.union, parts) if parts else spark.createDataFrame([], schema)


def merge_visitor_batch(spark: SparkSession, log_batch: DataFrame, store: str) -> None:
    """Merge the stored files of ``log_batch`` (action_log rows) into ``store``; one merge at a time."""
    store = store.rstrip("/")
    last = _current(spark, store)
    number = last + 1
    new = log_batch.join(_read(spark, store, runs_until(last), "files", "stored_name string"), "stored_name", "left_anti")
    covered = [run for run in runs_until(last) if run > number & last]
    profiles, names = _batch_profiles(new), new.select("stored_name").distinct()
    if covered:
        profiles = _folded(profiles.unionByName(_read(spark, store, covered, "profiles", PROFILE)))
        names = names.union(_read(spark, store, covered, "files", "stored_name string"))
    profiles.write.mode("overwrite").parquet(f"{store}/profiles-{number}")
    names.write.mode("overwrite").parquet(f"{store}/files-{number}")
    spark.range(1).select(F.lit(number).alias("version")).write.mode("append").parquet(f"{store}/versions")


def visitor_profiles(spark: SparkSession, store: str) -> DataFrame:
    """The profile table: one row per user text.

    Columns: user_id, first_seen, last_seen (timestamp without zone),
    records, active_days, total_used.
    """
    store = store.rstrip("/")
    rows = _folded(_read(spark, store, runs_until(_current(spark, store)), "profiles", PROFILE))
    return rows.select(
        "user_id", "first_seen", "last_seen", "records", F.size("days").cast("bigint").alias("active_days"), F.col("total_used").try_cast("bigint").alias("total_used")
    )
