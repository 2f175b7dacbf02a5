"""Structured Streaming versions of the log jobs.

Each stream reads landed log rows (Parquet files of ``stored_name``,
``line_no``, ``line``) from a folder as they arrive, applies the same
operators as the batch jobs, and keeps its progress in a checkpoint folder,
so a stopped stream restarts where it left off without losing or repeating
rows.

Running aggregates use update mode and ``foreachBatch`` into a changelog with snapshots (``changelog``): a batch that
is replayed after a failure rewrites the same rows.  The current value of a
key is its row in the latest batch (``latest_values``).  State lives in the
state store (RocksDB is recommended: ``spark.sql.streaming.stateStore.
providerClass``) and holds one entry per group key, or per (date, user) pair
for the exact visitor count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from actionlog.functions.amounts import total
from actionlog.functions.log_format import STANDARD, LogFormat
from actionlog.operators.aggregates import hourly_accepted
from actionlog.operators.files import upload_epoch
from actionlog.operators.filters import sequence_filter
from actionlog.operators.validate import PROFILES, validate
from actionlog.operators.visitors import visitor_records
from actionlog.sources.landing import append_new_lines
from actionlog.sources.records import LF, log_records
from actionlog.streaming.changelog import changelog_writer, latest, read_changes

LOG_SCHEMA = "stored_name string, line_no bigint, line string"
HOURLY_SCHEMA = "event_date string, event_hour string, total_used bigint, total_returned bigint"
VISITOR_SCHEMA = "event_date string, unique_visitors bigint"
COUNTER_SCHEMA = "counter string, value bigint"
USAGE_SCHEMA = "window_start timestamp, window_end timestamp, records bigint, total_used bigint"


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def table_stream(spark: SparkSession, path: str, schema: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows arriving as Parquet files under the folder ``path``.

    A single Parquet file is also accepted: its folder is watched for files of
    that name only.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_file(spark, path):
        folder, _, name = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder or "/")
    return reader.parquet(path)


def log_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed log rows arriving under ``path``."""
    return table_stream(spark, path, LOG_SCHEMA, max_files_per_trigger)


def triggered(writer: DataStreamWriter, once: bool) -> DataStreamWriter:
    """Runs over what is there and stops, or goes on every ten seconds."""
    return writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")


def _start(df: DataFrame, out: str, checkpoint: str, once: bool, keys: list[str], schema: str) -> StreamingQuery:
    write = changelog_writer(out, schema, latest(keys))
    return triggered(df.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write), once).start()


def latest_values(spark: SparkSession, out: str, keys: list[str], schema: str) -> DataFrame:
    """Current value of every key of a changelog with columns ``schema``: its row of the latest batch.

    No row when no batch was written yet.
    """
    return latest(keys)(read_changes(spark, out, schema))


def hourly_totals_stream(
    spark: SparkSession, source: str, out: str, checkpoint: str, once: bool = True, files_per_trigger: int | None = None
) -> StreamingQuery:
    """Running hourly used and returned totals; ends equal to the batch job."""
    rows = log_records(log_stream(spark, source, files_per_trigger))
    v = hourly_accepted(rows, ("event_date", "event_hour", "used", "returned"))
    agg = v.groupBy("event_date", "event_hour").agg(
        total("used").alias("total_used"), total("returned").alias("total_returned")
    )
    return _start(agg, out, checkpoint, once, ["event_date", "event_hour"], HOURLY_SCHEMA)


def daily_visitors_stream(
    spark: SparkSession, source: str, out: str, checkpoint: str, once: bool = True, files_per_trigger: int | None = None
) -> StreamingQuery:
    """Exact distinct users per date; a user seen again later is not recounted.

    The (date, user) pairs already seen are the de-duplication state.
    """
    rows = log_records(log_stream(spark, source, files_per_trigger))
    pairs = visitor_records(rows).dropDuplicates(["event_date", "user_id"])
    agg = pairs.groupBy("event_date").agg(F.count(F.lit(1)).alias("unique_visitors"))
    return _start(agg, out, checkpoint, once, ["event_date"], VISITOR_SCHEMA)


def hourly_quality_stream(
    spark: SparkSession, source: str, out: str, checkpoint: str, once: bool = True, files_per_trigger: int | None = None
) -> StreamingQuery:
    """Running counts of the hourly job's rejection reasons and valid records."""
    rows = log_records(log_stream(spark, source, files_per_trigger))
    v = validate(rows, "hourly", keep=())
    name = F.coalesce(F.col("reject_reason"), F.lit("VALID_RECORDS"))
    agg = v.groupBy(name.alias("counter")).agg(F.count(F.lit(1)).alias("value"))
    return _start(agg, out, checkpoint, once, ["counter"], COUNTER_SCHEMA)


def hourly_quality_counters(spark: SparkSession, out: str) -> DataFrame:
    """Final counters of ``hourly_quality_stream``, zeros included, plus RECORDS."""
    names = [*PROFILES["hourly"].counters, "VALID_RECORDS"]
    current = latest_values(spark, out, ["counter"], COUNTER_SCHEMA)
    all_names = spark.createDataFrame([(n,) for n in names], "counter string")
    counts = all_names.join(current, "counter", "left").select(
        "counter", F.coalesce(F.col("value"), F.lit(0)).cast("bigint").alias("value")
    )
    total = counts.agg(F.sum("value").cast("bigint").alias("value")).select(
        F.lit("RECORDS").alias("counter"), "value"
    )
    return counts.unionByName(total)


def sequence_filter_stream(
    spark: SparkSession, source: str, out: str, checkpoint: str, log_format: LogFormat = STANDARD, once: bool = True, files_per_trigger: int | None = None
) -> StreamingQuery:
    """Append kept raw lines to a text folder, exactly once."""
    rows = log_records(log_stream(spark, source, files_per_trigger), LF)
    kept = sequence_filter(rows, log_format)
    writer = (
        kept.writeStream.format("text")
        .outputMode("append")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
    )
    return triggered(writer, once).start()


def read_kept_lines(spark: SparkSession, out: str) -> DataFrame:
    """Lines written by ``sequence_filter_stream``, their CRs kept.  Columns: line."""
    return spark.read.schema("line string").option("lineSep", "\n").text(out)


def log_ingest_stream(
    spark: SparkSession, source: str, landing: str, checkpoint: str, once: bool = True, files_per_trigger: int | None = None
) -> StreamingQuery:
    """Land arriving rows into the landing table, each key once.

    Each micro-batch appends only keys not landed yet; the check reads just
    the partitions of the batch's upload epochs.  A replayed batch adds
    nothing, so restarts neither lose nor repeat lines.
    """
    rows = log_stream(spark, source, files_per_trigger)

    def land(batch: DataFrame, batch_id: int) -> None:
        append_new_lines(batch.sparkSession, batch, landing)

    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(land)
    return triggered(writer, once).start()


def event_time_usage_stream(
    spark: SparkSession,
    source: str,
    out: str,
    checkpoint: str,
    window: str = "10 minutes",
    watermark: str = "1 hour",
    once: bool = True,
    files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Ten-minute event-time windows of used amounts, finalised by a watermark.

    Records are those the hourly totals job accepts with a ``YYYY-MM-DD`` date
    and ``HH:MM:SS`` time.  A window is written once, when the watermark
    (latest event time seen minus ``watermark``) passes its end; records
    older than the watermark are dropped.  A record dated over a day after its
    file was uploaded is left out, since it would move the watermark past all
    others.  Output columns: window_start,
    window_end, records, total_used.
    """
    rows = log_records(log_stream(spark, source, files_per_trigger))
    v = hourly_accepted(rows, ("stored_name", "event_date", "event_time", "used"))
    ts = F.try_to_timestamp(F.concat_ws(" ", "event_date", "event_time"), F.lit("yyyy-MM-dd HH:mm:ss"))
    latest = F.timestamp_seconds(upload_epoch(F.col("stored_name")) + 86_400)
    timed = v.select(ts.alias("event_ts"), "used", latest.alias("latest")).where("event_ts <= coalesce(latest, event_ts)")
    agg = (
        timed.withWatermark("event_ts", watermark)
        .groupBy(F.window("event_ts", window))
        .agg(F.count(F.lit(1)).alias("records"), total("used").alias("total_used"))
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "records",
            "total_used",
        )
    )
    writer = (
        agg.writeStream.format("parquet")
        .outputMode("append")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
    )
    return triggered(writer, once).start()
