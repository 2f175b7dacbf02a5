"""Visitor and per-user analytics.

Users are opaque texts (``012345`` and ``12345`` differ).  One scripted user
writes about a tenth of all records, so every per-user aggregate here is a
``groupBy`` with partial aggregation before the shuffle, and rankings use a
window whose row limit Spark applies per task before the exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from actionlog.functions.amounts import total
from actionlog.functions.text import hour_text, is_valid_hour
from actionlog.operators.aggregates import hourly_accepted
from actionlog.operators.validate import validate

ISO_DATE = "^[0-9]{4}-[0-9]{2}-[0-9]{2}\\z"


def calendar_date(text):
    """The date of a ``YYYY-MM-DD`` text naming a real calendar day, else NULL."""
    return F.when(text.rlike(ISO_DATE), F.try_to_date(text, "yyyy-MM-dd"))


def visitor_records(records: DataFrame, keep=("user_id", "event_date")) -> DataFrame:
    """Records the daily visitor job accepts (non-empty user and date)."""
    return validate(records, "visitor", keep=keep).where(F.col("reject_reason").isNull())


def hourly_unique_visitors(records: DataFrame) -> DataFrame:
    """Exact distinct users per event date and hour.

    Accepted as by the daily visitor job, and the hour (text before the first
    colon of the time) must be two characters reading as 0-23.  Columns:
    event_date, event_hour, unique_visitors.
    """
    v = visitor_records(records, keep=("user_id", "event_date", "event_time"))
    v = v.select("user_id", "event_date", hour_text(F.col("event_time")).alias("event_hour"))
    return (
        v.where(is_valid_hour(F.col("event_hour")))
        .groupBy("event_date", "event_hour")
        .agg(F.count_distinct("user_id").alias("unique_visitors"))
    )


def daily_top_users_by_usage(records: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` users with the largest total used amount on each date.

    Ties go to the bytewise smaller user text.  Users are aggregated per
    (date, user) first; ``row_number() <= k`` lets Spark keep only k rows per
    date in each task before the window's shuffle.  Columns: event_date, rank,
    user_id, total_used, records.
    """
    v = hourly_accepted(records, ("user_id", "event_date", "used")).where(F.col("user_id") != "")
    per_user = v.groupBy("event_date", "user_id").agg(
        total("used").alias("total_used"), F.count(F.lit(1)).alias("records")
    )
    w = Window.partitionBy("event_date").orderBy(F.col("total_used").desc(), F.col("user_id").asc())
    return (
        per_user.select("*", F.row_number().over(w).alias("rank"))
        .where(F.col("rank") <= k)
        .select("event_date", F.col("rank").cast("int"), "user_id", "total_used", "records")
    )


def user_daily_activity(records: DataFrame) -> DataFrame:
    """Per user and date: records, totals, distinct codes, first and last time.

    Codes are not validated and compare as text; times compare bytewise.
    Columns: user_id, event_date, records, total_used, total_returned,
    distinct_codes, first_time, last_time.
    """
    v = hourly_accepted(
        records, ("user_id", "event_date", "event_time", "action_code", "used", "returned")
    ).where(F.col("user_id") != "")
    return v.groupBy("user_id", "event_date").agg(
        F.count(F.lit(1)).alias("records"),
        total("used").alias("total_used"),
        total("returned").alias("total_returned"),
        F.count_distinct("action_code").alias("distinct_codes"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
    )


def daily_dominant_user(records: DataFrame) -> DataFrame:
    """Per date, the user with the most records and that user's share.

    Ties go to the bytewise smaller user.  Two aggregations and no window:
    the per-date pick is ``min(struct(-records, user))``, which Spark merges
    partially like any other aggregate.  Columns: event_date, user_id,
    records, total_records, share.
    """
    per_user = visitor_records(records).groupBy("event_date", "user_id").agg(
        F.count(F.lit(1)).alias("records")
    )
    best = per_user.groupBy("event_date").agg(
        F.min(F.struct((-F.col("records")).alias("neg"), F.col("user_id").alias("user"))).alias("_top"),
        F.sum("records").alias("total_records"),
    )
    return best.select(
        "event_date",
        F.col("_top.user").alias("user_id"),
        (-F.col("_top.neg")).alias("records"),
        F.col("total_records").cast("bigint").alias("total_records"),
        ((-F.col("_top.neg")) / F.col("total_records")).cast("double").alias("share"),
    )


def dated_visitors(records: DataFrame) -> DataFrame:
    """Visitor records whose date is a real calendar day, with that day as ``_day``."""
    v = visitor_records(records)
    return v.select("user_id", "event_date", calendar_date(F.col("event_date")).alias("_day")).where(
        F.col("_day").isNotNull()
    )


def _daily_newcomers(records: DataFrame) -> DataFrame:
    """Per real calendar date its distinct users and those seen there first; the log is read once.

    The window runs over a user's distinct dates, not over records.
    """
    days = dated_visitors(records).distinct()
    first = F.min("_day").over(Window.partitionBy("user_id"))
    return days.select("event_date", "_day", (F.col("_day") == first).alias("_new")).groupBy("event_date", "_day").agg(
        F.count(F.lit(1)).alias("unique_visitors"), F.count_if("_new").alias("new_visitors")
    )


def daily_new_visitors(records: DataFrame) -> DataFrame:
    """Per real calendar date: distinct users, and users seen there first.

    A user's first date is the earliest date with an accepted record.
    Columns: event_date, unique_visitors, new_visitors.
    """
    return _daily_newcomers(records).drop("_day")


def cumulative_unique_visitors(records: DataFrame) -> DataFrame:
    """Running number of distinct users seen on or before each date.

    Equal to the running sum of first-seen users, taken over one row per date.
    Columns: event_date, cumulative_visitors.
    """
    until = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return _daily_newcomers(records).select("event_date", F.sum("new_visitors").over(until).alias("cumulative_visitors"))


def approx_daily_unique_visitors(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per date.

    Each task keeps a fixed-size sketch per date, so memory does not grow
    with the number of users.  At ``rsd=0.01`` the standard error is 1%.
    Columns: event_date, approx_visitors.
    """
    return visitor_records(records).groupBy("event_date").agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("approx_visitors")
    )


def approx_frequent_users(records: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Users holding at least ``min_share`` of a date's accepted records.

    Counts per (date, user) are exact and partially aggregated; the shares
    reported are exact as well.  Columns: event_date, user_id, approx_share.
    """
    per_user = visitor_records(records).groupBy("event_date", "user_id").agg(F.count(F.lit(1)).alias("_n"))
    totals = per_user.groupBy("event_date").agg(F.sum("_n").alias("_total"))
    return (
        per_user.join(totals, "event_date")
        .select("event_date", "user_id", (F.col("_n") / F.col("_total")).cast("double").alias("approx_share"))
        .where(F.col("approx_share") >= min_share)
    )
