"""Resource (used / returned amount) analytics built on the two totals jobs.

The daily and hourly totals jobs read amounts differently (flag, sign, empty
date, trimming), so nothing here derives one from the other; each analytic
names the job whose reading it reuses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from actionlog.functions.amounts import total
from actionlog.operators.aggregates import (
    daily_resource_totals,
    hourly_accepted,
    hourly_resource_totals,
)
from actionlog.operators.validate import SEVEN_FIELDS, validate
from actionlog.sources.records import split_at_cr


def cleaned_records(lf_records: DataFrame) -> DataFrame:
    """Records kept by resource cleaning, as LF-ended records with their keys."""
    kept = validate(lf_records, "clean", keep=("stored_name", "line_no", "record")).where(
        F.col("reject_reason").isNull()
    )
    return kept.select("stored_name", "line_no", "record")


def clean_daily_resource_totals(lf_records: DataFrame) -> DataFrame:
    """Daily totals over the lines resource cleaning keeps.

    The kept lines are read again the way the daily totals job reads a line
    (split at CR, its own rules).  Columns: event_date, total_used,
    total_returned.
    """
    return daily_resource_totals(split_at_cr(cleaned_records(lf_records)))


def clean_hourly_resource_totals(lf_records: DataFrame) -> DataFrame:
    """Hourly totals over the lines resource cleaning keeps.

    Columns: event_date, event_hour, total_used, total_returned.
    """
    return hourly_resource_totals(split_at_cr(cleaned_records(lf_records)))


def dedup_hourly_resource_totals(records: DataFrame) -> DataFrame:
    """Hourly totals counting each distinct trimmed record text once.

    Re-uploads, double landings and writer retries repeat the same text; the
    first aggregation keys on (date, hour, text), which spreads the records by
    text hash and drops copies within each task before the shuffle.  Columns:
    event_date, event_hour, total_used, total_returned, records.
    """
    v = hourly_accepted(records, ("text", "event_date", "event_hour", "used", "returned"))
    distinct = v.groupBy("event_date", "event_hour", "text").agg(
        F.first("used").alias("used"), F.first("returned").alias("returned")
    )
    return distinct.groupBy("event_date", "event_hour").agg(
        total("used").alias("total_used"),
        total("returned").alias("total_returned"),
        F.count(F.lit(1)).alias("records"),
    )


def hourly_usage_profile(records: DataFrame) -> DataFrame:
    """Typical used amount per hour text across dates, from the hourly totals.

    Columns: event_hour, days, mean_used, max_used, total_returned.
    """
    return hourly_resource_totals(records).groupBy("event_hour").agg(
        F.count(F.lit(1)).alias("days"),
        F.avg("total_used").cast("double").alias("mean_used"),
        F.max("total_used").alias("max_used"),
        total("total_returned").alias("total_returned"),
    )


def daily_hourly_total_gap(records: DataFrame) -> DataFrame:
    """Daily totals against hourly totals rolled up per date, and their gaps.

    Both sides are per-date results (tens of rows per year of log); the full
    outer join is over those, not over records.  Columns: event_date,
    daily_used, daily_returned, hourly_used, hourly_returned, used_gap,
    returned_gap.
    """
    daily = daily_resource_totals(records).select(
        "event_date", F.col("total_used").alias("daily_used"), F.col("total_returned").alias("daily_returned")
    )
    hourly = hourly_resource_totals(records).groupBy("event_date").agg(
        total("total_used").alias("hourly_used"), total("total_returned").alias("hourly_returned")
    )
    both = daily.join(hourly, "event_date", "full")
    z = F.lit(0).cast("bigint")
    cols = {c: F.coalesce(F.col(c), z) for c in ("daily_used", "daily_returned", "hourly_used", "hourly_returned")}
    return both.select(
        "event_date",
        *[v.alias(k) for k, v in cols.items()],
        (cols["daily_used"] - cols["hourly_used"]).alias("used_gap"),
        (cols["daily_returned"] - cols["hourly_returned"]).alias("returned_gap"),
    )


def _count(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def flag_mismatch_counts(records: DataFrame) -> DataFrame:
    """Per date, records whose flag and returned amount disagree.

    Over trimmed seven-field records: a false flag with a non-zero returned
    integer, a true flag with 0 or an unreadable returned amount, and a
    returned amount above the used one.  Columns: event_date, records,
    false_flag_with_return, true_flag_without_return, returned_above_used.
    """
    v = validate(records, SEVEN_FIELDS, keep=("event_date", "used", "returned", "is_returned")).where(
        F.col("reject_reason").isNull()
    )
    flag, used, ret = F.col("is_returned"), F.col("used"), F.col("returned")
    return v.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("records"),
        _count(~flag & ret.isNotNull() & (ret != 0)).alias("false_flag_with_return"),
        _count(flag & (ret.isNull() | (ret == 0))).alias("true_flag_without_return"),
        _count(used.isNotNull() & ret.isNotNull() & (ret > used)).alias("returned_above_used"),
    )


def hourly_usage_anomalies(records: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Date-hours whose used total is more than ``threshold`` deviations out.

    Mean and population standard deviation of total_used per two-digit hour
    over the dates having that hour.  Both steps run over the hourly totals
    (one row per date and hour).  Columns: event_date, event_hour,
    total_used, mean_used, stddev_used, z.
    """
    hourly = hourly_resource_totals(records).where(F.col("event_hour").rlike("^(?:[01][0-9]|2[0-3])\\z"))
    stats = hourly.groupBy("event_hour").agg(
        F.avg("total_used").alias("mean_used"), F.stddev_pop("total_used").alias("stddev_used")
    )
    z = (F.col("total_used") - F.col("mean_used")) / F.col("stddev_used")
    return (
        hourly.join(stats, "event_hour")
        .where((F.col("stddev_used") > 0) & (F.abs(F.col("total_used") - F.col("mean_used")) > threshold * F.col("stddev_used")))
        .select("event_date", "event_hour", "total_used", "mean_used", "stddev_used", z.alias("z"))
    )


def approx_daily_used_quantiles(records: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of used per date.

    ``percentile_approx`` keeps a bounded Greenwald-Khanna summary per task
    and date; the rank error is at most n / ``accuracy``.  Columns:
    event_date, records, p50, p90, p99.
    """
    v = hourly_accepted(records, ("event_date", "used"))
    agg = v.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("records"),
        F.percentile_approx("used", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return agg.select("event_date", "records", *[F.col("_q")[i].alias(n) for i, n in enumerate(("p50", "p90", "p99"))])
