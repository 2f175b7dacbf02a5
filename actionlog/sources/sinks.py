"""Writers: tab-separated reports, raw log lines and the published log table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def report_lines(df: DataFrame, keys: list[str], num_files: int = 1) -> DataFrame:
    """Result rows as headerless TAB-joined text, grouped and sorted for writing.

    Rows are hash-partitioned on ``keys`` into ``num_files`` partitions (so
    every key sits in exactly one file) and sorted by key inside each; no
    global sort, so no range-partitioning sample pass.  Integers print in
    plain decimal and an empty text stays empty between its TABs.
    Columns: text.
    """
    cols = [F.col(c).cast("string") for c in df.columns]
    return (
        df.repartition(num_files, *keys)
        .sortWithinPartitions(*keys)
        .select(F.concat_ws("\t", *cols).alias("text"))
    )


def write_report(df: DataFrame, path: str, keys: list[str], num_files: int = 1) -> None:
    """Write ``report_lines`` as text files; fails when ``path`` exists."""
    report_lines(df, keys, num_files).write.mode("errorifexists").text(path)


def write_log_lines(df: DataFrame, path: str) -> None:
    """Write kept raw lines unchanged (one per LF-ended line); no shuffle.

    Fails when ``path`` exists.  Read back with ``lineSep="\\n"`` to keep CRs.
    """
    df.select("line").write.mode("errorifexists").text(path)


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Write a quarantine or other result table as Parquet and return it as written; fails when present."""
    writer = df.write.mode("errorifexists")
    (writer.partitionBy(partition_by) if partition_by else writer).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def publish_log_table(
    spark: SparkSession, rows: DataFrame, name: str, path: str
) -> DataFrame:
    """Publish parsed log rows as catalog table ``name`` at ``path``.

    Partitioned by ``event_date`` so date filters prune files.  Rows are
    rebalanced by date, so that a date gets as many writers as its size calls
    for.  Returns the table as read back through the catalog, with an empty
    date restored from the NULL the partition path stores for it.
    """
    (
        rows.hint("rebalance", F.col("event_date"))
        .write.mode("overwrite")
        .format("parquet")
        .partitionBy("event_date")
        .option("path", path)
        .saveAsTable(name)
    )
    return read_log_table(spark, name)


def read_log_table(spark: SparkSession, name: str) -> DataFrame:
    """A published log table, empty dates as ``""`` rather than NULL."""
    t = spark.table(name)
    return t.select(
        "user_id",
        F.coalesce(F.col("event_date"), F.lit("")).alias("event_date"),
        "event_time",
        "action_code",
        "used",
        "is_returned",
        "returned",
    )


def publish_user_history(spark: SparkSession, rows: DataFrame, name: str, path: str, buckets: int = 64) -> DataFrame:
    """Publish rows with user_id and position as catalog table ``name`` at ``path``, kept together by user.

    A user's records lie in one of ``buckets`` buckets, in order within each
    file, so a query for one user reads that bucket only and one that groups or
    joins by user needs no shuffle.  Choose buckets so that one fits a task.
    """
    (
        rows.write.mode("overwrite")
        .format("parquet")
        .bucketBy(buckets, "user_id")
        .sortBy("user_id", "position")
        .option("path", path)
        .saveAsTable(name)
    )
    return spark.table(name)
