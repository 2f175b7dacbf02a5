"""Distinct users over any range of dates, from a small sketch stored for each date.

A sketch (HyperLogLog) of a few kilobytes stands for all users of a date.
Sketches of several dates merge into that of all their users, each counted
once, so a week or month is estimated from as many rows as it has days and the
log isn't read.  Adding a file again changes nothing.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from actionlog.operators.visitors import dated_visitors
from actionlog.session import checkpointed
from actionlog.sources.landing import read_landing, touched_partitions, write_partitions

#: A sketch has 2 ** 14 registers: a standard error of 0.65 %.
PRECISION = 14
STATE = "sketch binary, day string"


def add_visitors(spark: SparkSession, records: DataFrame, store: str) -> None:
    """Adds the users of ``records`` to the sketches of their dates; other dates keep their files."""
    users = dated_visitors(records)
    new = checkpointed(users.groupBy(F.col("event_date").alias("day")).agg(F.hll_sketch_agg("user_id", F.lit(PRECISION)).alias("sketch")).select("sketch", "day"))
    stored = read_landing(spark, store, STATE)
    if stored is not None:
        both = new.union(touched_partitions(stored, new, "day"))
        new = checkpointed(both.groupBy("day").agg(F.hll_union_agg("sketch").alias("sketch")).select("sketch", "day"))
    write_partitions(new, store, by="day")


def _sketches(spark: SparkSession, store: str) -> DataFrame:
    stored = read_landing(spark, store, STATE)
    return spark.createDataFrame([], STATE) if stored is None else stored


def visitors_between(spark: SparkSession, store: str, first: str, last: str) -> float:
    """Estimated distinct users from the date ``first`` to ``last``, both included."""
    days = _sketches(spark, store).where(F.col("day").between(first, last))
    return float(days.agg(F.hll_sketch_estimate(F.hll_union_agg("sketch"))).first()[0] or 0)


def range_unique_visitors(spark: SparkSession, store: str, lengths: Iterable[int] = (1, 7, 28)) -> DataFrame:
    """Estimated distinct users of the ranges of ``lengths`` days that end on each stored date.

    Columns: last_date, days, approx_visitors.
    """
    days = _sketches(spark, store)
    ends = days.select(F.col("day").alias("last_date"))
    spans = F.explode(F.array(*[F.lit(n) for n in lengths])).alias("days")
    wanted = ends.select("last_date", spans).select("*", F.explode(F.sequence(F.lit(0), F.col("days") - 1)).alias("_back"))
    wanted = wanted.withColumn("day", F.date_format(F.date_sub(F.to_date("last_date"), F.col("_back")), "yyyy-MM-dd"))
    union = F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("approx_visitors")
    return wanted.join(days, "day").groupBy("last_date", "days").agg(union)
