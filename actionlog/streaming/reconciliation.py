"""Matches uploads with landed log files while both arrive as streams.

Each stream runs by itself and notes what it has seen of each stored file: the
smallest upload id, or which lines.  Lines are noted as bitmaps, one bit each,
so seeing a line again changes nothing and no line has to be remembered as a
key.  Notes only ever add up, whatever the order in which rows arrive, so a file
reported as missing is matched as soon as its other side is there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from actionlog.streaming.changelog import changelog_writer, read_changes
from actionlog.streaming.jobs import log_stream, table_stream, triggered

UPLOAD_SCHEMA = "upload_id bigint, uploaded_at timestamp, client_host string, source_name string, stored_name string, status int, content_length bigint"
SEEN = "stored_name string, upload_id bigint, part bigint, lines binary"


def _folded(seen: DataFrame) -> DataFrame:
    return seen.groupBy("stored_name", "part").agg(
        F.min("upload_id").alias("upload_id"), F.bitmap_or_agg("lines").alias("lines")
    ).select("stored_name", "upload_id", "part", F.when(F.col("part").isNotNull(), F.col("lines")).alias("lines"))


def _notes(rows: DataFrame, out: str, checkpoint: str, once: bool, summary) -> StreamingQuery:
    write = changelog_writer(out, SEEN, _folded)
    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(lambda batch, batch_id: write(summary(batch), batch_id))
    return triggered(writer, once).start()


def uploads_seen_stream(spark: SparkSession, source: str, out: str, checkpoint: str, once: bool = True, files_per_trigger: int | None = None) -> StreamingQuery:
    """Notes the stored files that uploads with status 200 announce."""
    null = F.lit(None)
    announced = lambda batch: batch.where("status = 200 and stored_name is not null").groupBy("stored_name").agg(F.min("upload_id").alias("upload_id")).select(
        "stored_name", "upload_id", null.cast("bigint").alias("part"), null.cast("binary").alias("lines")
    )
    return _notes(table_stream(spark, source, UPLOAD_SCHEMA, files_per_trigger), out, checkpoint, once, announced)


def files_seen_stream(spark: SparkSession, source: str, out: str, checkpoint: str, once: bool = True, files_per_trigger: int | None = None) -> StreamingQuery:
    """Notes the lines of stored files that have landed."""
    landed = lambda batch: batch.groupBy("stored_name", F.bitmap_bucket_number("line_no").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("line_no")).alias("lines")
    ).select("stored_name", F.lit(None).cast("bigint").alias("upload_id"), "part", "lines")
    return _notes(log_stream(spark, source, files_per_trigger), out, checkpoint, once, landed)


def upload_reconciliation(spark: SparkSession, uploads_seen: str, files_seen: str) -> DataFrame:
    """What both streams have seen so far, at any time while they run or after.

    Columns: stored_name, outcome (matched, missing_log or missing_upload),
    upload_id (the smallest, NULL if none), lines (distinct line numbers).
    """
    seen = read_changes(spark, uploads_seen, SEEN).union(read_changes(spark, files_seen, SEEN))
    parts = _folded(seen).select("*", F.coalesce(F.bitmap_count("lines"), F.lit(0)).alias("n"))
    files = parts.groupBy("stored_name").agg(F.min("upload_id").alias("upload_id"), F.sum("n").alias("lines"))
    outcome = F.when(F.col("lines") == 0, "missing_log").when(F.col("upload_id").isNull(), "missing_upload").otherwise("matched")
    return files.select("stored_name", outcome.alias("outcome"), "upload_id", "lines")
