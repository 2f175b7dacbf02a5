"""Changelogs of running streams, with snapshots, so that reading one stays cheap however long it runs.

Each micro-batch writes its rows to a folder of its own, which a replay of the
batch overwrites.  Batches are numbered through; every so many of them begin a
new chapter with a snapshot of all chapters before, folded by the rule of the
log (the latest row of a key, a sum, a union).  A reader takes the last whole
snapshot and the batches since.  Older chapters are no longer read or listed;
they stay until whoever owns the folder removes them.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Fold = Callable[[DataFrame], DataFrame]

#: Batches between two snapshots.
CHAPTER = 50


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder of any file system; none if there is no such folder."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [x.getPath().getName() for x in fs.listStatus(folder)] if fs.exists(folder) else []


def _numbers(names: list[str], kind: str) -> list[int]:
    return sorted(int(name.removeprefix(kind)) for name in names if name.startswith(kind))


def read_changes(spark: SparkSession, out: str, schema: str, before: int | None = None) -> DataFrame:
    """The last snapshot, with batch_id -1, and all rows of the batches since.

    ``before`` leaves out that chapter and later ones.  Columns: those of
    ``schema``, then batch_id.
    """
    out = out.rstrip("/")
    names = folder_names(spark, out)
    whole = [n for n in _numbers(names, "snapshot-") if (before is None or n < before) and "_SUCCESS" in folder_names(spark, f"{out}/snapshot-{n}")]
    start = whole[-1] if whole else 0
    parts = [spark.read.schema(schema).parquet(f"{out}/snapshot-{start}").withColumn("batch_id", F.lit(-1).cast("bigint"))] if whole else []
    for n in _numbers(names, "changes-"):
        if n >= start and (before is None or n < before):
            parts.append(spark.read.schema(f"{schema}, batch_id bigint").parquet(f"{out}/changes-{n}"))
    return reduce(DataFrame.union, parts) if parts else spark.createDataFrame([], f"{schema}, batch_id bigint")


def changelog_writer(out: str, schema: str, fold: Fold, chapter: int = CHAPTER) -> Callable[[DataFrame, int], None]:
    """A function for foreachBatch that keeps a changelog in ``out``.

    ``fold`` turns rows of ``schema`` with their batch_id into rows of
    ``schema`` that say the same.
    """
    out = out.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, n = batch.sparkSession, batch_id // chapter
        if n and "_SUCCESS" not in folder_names(spark, f"{out}/snapshot-{n}"):
            fold(read_changes(spark, out, schema, before=n)).write.mode("overwrite").parquet(f"{out}/snapshot-{n}")
        (
            batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(f"{out}/changes-{n}")
        )

    return write


def latest(keys: list[str]) -> Fold:
    """Keeps of each key its row of the latest batch."""

    def fold(rows: DataFrame) -> DataFrame:
        values = [c for c in rows.columns if c not in keys and c != "batch_id"]
        newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
        return newest.select(*[F.col(c) if c in keys else F.col(f"_v.{c}").alias(c) for c in rows.columns if c != "batch_id"])

    return fold
