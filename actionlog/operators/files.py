"""Per-file and per-upload analytics: copies, lateness, order and hosts.

A stored file name is ``<upload epoch seconds>_<original name>``.  One file may
hold a third of all rows, so nothing here sends a whole file to one task:
per-file results are partial aggregates, and the in-file order check scans
fixed-size chunks of a file in parallel (see ``out_of_order_records``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from actionlog.functions.amounts import exact_sum, total
from actionlog.functions.text import java_trim
from actionlog.operators.aggregates import hourly_accepted
from actionlog.operators.visitors import calendar_date
from actionlog.session import checkpointed

# Lines per chunk of a stored file in the parallel in-file scan.
CHUNK_LINES = 1 << 20

# Days from 1970-01-01 to 9999-12-31, the last date there is.
LAST_DAY = 2_932_896


def upload_epoch(stored_name: Column) -> Column:
    """Epoch seconds written before the first underscore of a stored name."""
    return F.substring_index(stored_name, "_", 1).try_cast("bigint")


def utc_date(epoch_seconds: Column) -> Column:
    """The UTC calendar date of epoch seconds, whatever the session time zone; NULL after the year 9999."""
    day = F.floor(epoch_seconds / F.lit(86400))
    return F.date_from_unix_date(F.when(day <= LAST_DAY, day).cast("int"))


def duplicate_records(records: DataFrame) -> DataFrame:
    """Trimmed record texts occurring more than once, with copies and files.

    Columns: record, copies, stored_files.  Partial aggregation on
    (text, stored_name) collapses copies inside each task first.
    """
    text = java_trim(F.col("record"))
    t = records.select(text.alias("record"), "stored_name").where(F.col("record") != "")
    per_file = t.groupBy("record", "stored_name").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_file.groupBy("record")
        .agg(F.sum("_n").cast("bigint").alias("copies"), F.count(F.lit(1)).alias("stored_files"))
        .where(F.col("copies") > 1)
    )


def distinct_lines(log: DataFrame) -> DataFrame:
    """One row per (stored_name, line_no): rows landed twice collapse.

    Rows with equal keys are copies, so any one of them stands for the line.
    Also returns ``_rows``, how many rows carried the key.
    """
    return log.groupBy("stored_name", "line_no").agg(
        F.first("line").alias("line"), F.count(F.lit(1)).alias("_rows")
    )


def stored_file_copies(log: DataFrame) -> DataFrame:
    """Stored files whose content equals another stored file's.

    A file's content is its set of distinct (line_no, line).  Each file is
    reduced to a 128-bit fingerprint (two independent 64-bit hash sums over
    its distinct lines) plus its line and character counts; files are
    grouped on that, and each candidate, the only files read again, is then
    verified line by line against its group's first file.  Nothing pairs files within a group, so a group
    of many copies costs one row per file.  Columns: stored_name,
    first_stored_name, copies, lines.
    """
    lines = distinct_lines(log)
    per_file = lines.groupBy("stored_name").agg(
        F.sum(F.xxhash64(F.col("line_no"), F.col("line")).cast("decimal(20,0)")).alias("_h1"),
        F.sum(F.xxhash64(F.col("line"), F.col("line_no"), F.lit("second")).cast("decimal(20,0)")).alias("_h2"),
        F.sum(F.length(F.col("line"))).alias("_chars"),
        F.count(F.lit(1)).alias("lines"),
    )
    w = Window.partitionBy("_h1", "_h2", "_chars", "lines")
    groups = per_file.select(
        "stored_name",
        "lines",
        F.min("stored_name").over(w).alias("first_stored_name"),
        F.count(F.lit(1)).over(w).alias("copies"),
    ).where(F.col("copies") >= 2)
    groups = checkpointed(groups)
    lines = distinct_lines(log.join(groups.select("stored_name"), "stored_name", "left_semi"))
    # Exact check: every line of a candidate must equal the line of the same
    # number in its group's first file.  One join per candidate file against
    # one representative, never all pairs of a group.
    mine = lines.select("stored_name", "line_no", "line").join(
        groups.select("stored_name", "first_stored_name"), "stored_name"
    )
    first = lines.select(
        F.col("stored_name").alias("first_stored_name"), "line_no", F.col("line").alias("_first_line")
    )
    matched = (
        mine.join(first, ["first_stored_name", "line_no"], "left")
        .groupBy("stored_name")
        .agg(F.count_if(F.col("line") == F.col("_first_line")).alias("_same"))
    )
    return (
        groups.join(matched, "stored_name")
        .where(F.col("_same") == F.col("lines"))
        .select("stored_name", "first_stored_name", "copies", "lines")
    )


def late_records(records: DataFrame) -> DataFrame:
    """Per real event date: accepted records, those stored 2+ days late, worst delay.

    The upload date is the UTC date of the epoch in the stored name.  Columns:
    event_date, records, late_records, max_lateness_days.
    """
    v = hourly_accepted(records, ("stored_name", "event_date"))
    day = calendar_date(F.col("event_date"))
    late = F.datediff(utc_date(upload_epoch(F.col("stored_name"))), day)
    t = v.select("event_date", day.alias("_day"), late.alias("_late")).where(F.col("_day").isNotNull())
    return t.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("_late") >= 2).alias("late_records"),
        F.max("_late").cast("int").alias("max_lateness_days"),
    )


def out_of_order_records(records: DataFrame, chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """Per stored file, accepted records stamped earlier than an earlier record.

    Records are ordered by (line_no, piece) within a file; a record is out of
    order when its ``date time`` stamp is bytewise below the largest stamp
    before it.  Rows landed twice count once.

    The running maximum is a prefix scan.  To keep a very large file off a
    single task, each file is cut into chunks of ``chunk_lines`` lines: the
    scan runs per chunk in parallel, the chunk maxima are prefix-scanned
    (one row per chunk), and each record compares against the larger of its
    in-chunk prefix and the previous chunks' maximum.  Columns: stored_name,
    records, out_of_order.
    """
    v = hourly_accepted(records, ("stored_name", "line_no", "piece", "event_date", "event_time"))
    kept = v.where(
        F.col("event_date").rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}\\z")
        & F.col("event_time").rlike("^[0-9]{2}:[0-9]{2}:[0-9]{2}\\z")
    ).select(
        "stored_name",
        "line_no",
        "piece",
        F.concat_ws(" ", "event_date", "event_time").alias("stamp"),
        F.floor(F.col("line_no") / F.lit(chunk_lines)).alias("chunk"),
    ).where("stored_name is not null and chunk is not null")  # so that both branches below read one scan
    order = Window.partitionBy("stored_name", "chunk").orderBy("line_no", "piece")
    prev_key = F.lag(F.struct("line_no", "piece")).over(order)
    unique = kept.select("*", prev_key.alias("_prev")).where(
        F.col("_prev").isNull() | (F.col("_prev") != F.struct("line_no", "piece"))
    )
    in_chunk = unique.select(
        "stored_name",
        "chunk",
        "stamp",
        F.max("stamp").over(order.rowsBetween(Window.unboundedPreceding, -1)).alias("_before"),
    )
    chunk_max = in_chunk.groupBy("stored_name", "chunk").agg(F.max("stamp").alias("_cmax"))
    before_chunk = chunk_max.select(
        "stored_name",
        "chunk",
        F.max("_cmax")
        .over(Window.partitionBy("stored_name").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1))
        .alias("_earlier"),
    )
    joined = in_chunk.join(before_chunk, ["stored_name", "chunk"])
    bound = F.greatest(F.col("_before"), F.col("_earlier"))
    return joined.groupBy("stored_name").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.coalesce(F.col("stamp") < bound, F.lit(False))).alias("out_of_order"),
    )


def stored_uploads(uploads: DataFrame) -> DataFrame:
    """Per stored name, the successful upload with the smallest id."""
    ok = uploads.where((F.col("status") == 200) & F.col("stored_name").isNotNull())
    best = ok.groupBy("stored_name").agg(
        F.min(F.struct("upload_id", "client_host", "content_length")).alias("_u")
    )
    return best.select(
        "stored_name",
        F.col("_u.upload_id").alias("upload_id"),
        F.col("_u.client_host").alias("client_host"),
        F.col("_u.content_length").alias("content_length"),
    )


def file_reconciliation(log: DataFrame, landed: DataFrame, uploads: DataFrame) -> DataFrame:
    """Per stored file: batch epoch, source name, lines, repeats, bytes, upload.

    ``log`` are the rows as they came, ``landed`` the landing table, which
    holds each line once, so nothing is de-duplicated here.  ``file_bytes``
    counts the UTF-8 bytes of a file's lines plus one LF each.  Columns:
    stored_name, batch_epoch, source_name, lines, repeated_rows, file_bytes,
    upload_id, content_length.
    """
    stored = landed.groupBy("stored_name").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.octet_length("line") + 1).alias("file_bytes")
    )
    came = log.groupBy("stored_name").agg(F.count(F.lit(1)).alias("_rows"))
    per_file = stored.join(came, "stored_name").withColumn("repeated_rows", F.col("_rows") - F.col("lines"))
    up = stored_uploads(uploads).select("stored_name", "upload_id", "content_length")
    return per_file.join(up, "stored_name", "left").select(
        "stored_name",
        upload_epoch(F.col("stored_name")).alias("batch_epoch"),
        F.substr(F.col("stored_name"), F.instr(F.col("stored_name"), "_") + 1).alias("source_name"),
        "lines",
        F.col("repeated_rows").cast("bigint").alias("repeated_rows"),
        F.col("file_bytes").cast("bigint").alias("file_bytes"),
        "upload_id",
        "content_length",
    )


def per_host_daily_totals(records: DataFrame, uploads: DataFrame) -> DataFrame:
    """Daily totals per uploading host (hourly job's reading).

    Records are aggregated per (stored file, date) before the join, so the
    join sees one row per file and date; the host comes from the file's
    successful upload with the smallest id, NULL when unknown.  Columns:
    client_host, event_date, records, total_used, total_returned.
    """
    v = hourly_accepted(records, ("stored_name", "event_date", "used", "returned"))
    per_file = v.groupBy("stored_name", "event_date").agg(
        F.count(F.lit(1)).alias("records"), exact_sum("used").alias("u"), exact_sum("returned").alias("r")
    )
    hosts = stored_uploads(uploads).select("stored_name", "client_host")
    return (
        per_file.join(hosts, "stored_name", "left")
        .groupBy("client_host", "event_date")
        .agg(
            F.sum("records").cast("bigint").alias("records"),
            total("u").alias("total_used"),
            total("r").alias("total_returned"),
        )
    )


def upload_outcomes_daily(uploads: DataFrame) -> DataFrame:
    """Upload attempts per UTC day and client host, by outcome, with bytes sent.

    Columns: upload_date, client_host, attempts, stored, failed, empty,
    other, bytes.
    """
    status = F.col("status")
    return (
        uploads.select("*", utc_date(F.unix_seconds("uploaded_at")).alias("upload_date"))
        .groupBy("upload_date", "client_host")
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.count_if(status == 200).alias("stored"),
            F.count_if(status == 500).alias("failed"),
            F.count_if(status == 400).alias("empty"),
            F.count_if(~status.isin(200, 400, 500) | status.isNull()).alias("other"),
            F.sum("content_length").alias("bytes"),
        )
    )
