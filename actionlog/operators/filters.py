"""Filters that keep raw log lines unchanged, so their output feeds any job.

Both read records that end at LF only (``log_records(log, "lf")``), so a CR
stays part of the kept line.  They are narrow: a scan, a projection and a
filter in one stage, with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from actionlog.functions.log_format import STANDARD, LogFormat
from actionlog.operators.validate import validate


def sequence_filter(records: DataFrame, log_format: LogFormat = STANDARD) -> DataFrame:
    """Records whose fully valid code contains the format's sequence, as read.

    Dates, users and amounts are not checked; repeats are kept.  Filtering
    the output again returns it unchanged.  Columns: line.
    """
    valid = validate(records, "code", keep=("record", "action_code"), log_format=log_format).where(
        F.col("reject_reason").isNull()
    )
    return valid.where(F.col("action_code").contains(log_format.sequence)).select(F.col("record").alias("line"))


def resource_cleaning(records: DataFrame, log_format: LogFormat = STANDARD) -> DataFrame:
    """Records whose amounts are 32-bit integers with used >= returned, as read.

    The flag, date and sign are ignored.  Cleaning the output again returns it
    unchanged.  Columns: line.
    """
    kept = validate(records, "clean", keep=("record",), log_format=log_format).where(F.col("reject_reason").isNull())
    return kept.select(F.col("record").alias("line"))


def code_substrings(code):
    """Every distinct contiguous substring of a four-unit code, plus ``""``.

    A watched sequence occurs in a code exactly when it equals one of these,
    which turns "code contains sequence" into an equality join.
    """
    parts = [F.lit("")]
    for start in range(1, 5):
        for length in range(1, 6 - start):
            parts.append(F.substring(code, start, length))
    return F.array_distinct(F.array(*parts))


def watched_sequences(watch: DataFrame) -> DataFrame:
    """Watch-list entries with a sequence (seq_id, sequence), as typed."""
    return watch.where(F.col("sequence").isNotNull()).select("seq_id", "sequence")


def watchlist_sequence_filter(records: DataFrame, watch: DataFrame) -> DataFrame:
    """The sequence filter run once per watch-list entry, tagged with its id.

    The watch list is matched to the distinct codes, at most 65,536, by an
    equi-join on their substrings. Lines then join on their code, so a line is
    copied only for the entries that keep it.
    Columns: seq_id, line.
    """
    valid = validate(records, "code", keep=("record", "action_code")).where(
        F.col("reject_reason").isNull()
    )
    codes = valid.select(F.col("action_code").alias("watched_code")).distinct()
    matches = (
        codes.withColumn("sequence", F.explode(code_substrings(F.col("watched_code"))))
        .join(watched_sequences(watch), "sequence")
        .select("seq_id", "watched_code")
    )
    return valid.join(matches, F.col("action_code") == F.col("watched_code")).select(
        "seq_id", F.col("record").alias("line")
    )


def watched_sequence_daily_counts(records: DataFrame, watch: DataFrame) -> DataFrame:
    """Valid dated records per watch entry and date whose code holds the sequence.

    Records are first counted per (date, code), so the substring expansion and
    the join run over at most dates x 65,536 rows, not over records.
    Columns: seq_id, sequence, event_date, n.
    """
    valid = validate(records, "code_dated", keep=("event_date", "action_code")).where(
        F.col("reject_reason").isNull()
    )
    per_code = valid.groupBy("event_date", "action_code").agg(F.count(F.lit(1)).alias("_n"))
    exploded = per_code.select(
        "event_date", "_n", F.explode(code_substrings(F.col("action_code"))).alias("sequence")
    )
    return (
        exploded.join(watched_sequences(watch), "sequence")
        .groupBy("seq_id", "sequence", "event_date")
        .agg(F.sum("_n").cast("bigint").alias("n"))
    )
