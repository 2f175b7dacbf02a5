"""The landing table: stored log lines keyed by (stored_name, line_no).

The table is Parquet, partitioned by ``batch_epoch`` (the upload epoch that
prefixes every stored name), so a merge touches only the partitions of the
files it brings.  Three ways to fill it:

* ``land_batch``: write a batch of whole files; re-running the batch replaces
  its files, never appends;
* ``merge_into_landing``: upsert, an incoming line replaces the stored one;
* ``append_new_lines``: insert only keys not yet landed (the streaming path).

All three collapse rows landed twice, and all are idempotent.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from actionlog.functions.text import java_trim
from actionlog.operators.files import upload_epoch
from actionlog.session import checkpointed

KEY = ["stored_name", "line_no"]
# Lines of a file that are handled and written together, so that a very large file is spread over tasks.
PIECE_LINES = 1 << 16
SCHEMA = "stored_name string, line_no bigint, line string, batch_epoch bigint"


def landing_rows(log: DataFrame) -> DataFrame:
    """One row per key with its ``batch_epoch``; rows landed twice collapse.

    The only shuffle keeps each piece of a file together and in the order in
    which partitions are written, so the rows can be written as they are.
    """
    epoch, piece = upload_epoch(F.col("stored_name")), F.floor(F.col("line_no") / PIECE_LINES)
    lines = log.select(*KEY, "line", epoch.alias("batch_epoch"), piece.alias("_piece")).repartition("batch_epoch", "stored_name", "_piece")
    return lines.groupBy("batch_epoch", "stored_name", "_piece", "line_no").agg(F.first("line").alias("line")).select(*KEY, "line", "batch_epoch")


def read_landing(spark: SparkSession, path: str, schema: str = SCHEMA) -> DataFrame | None:
    """The landing table at ``path``, or None when nothing was written there yet.

    Also reads other partitioned tables, by their ``schema``.
    """
    try:
        rows = spark.read.schema(schema).parquet(path)
        return rows.where("line_no is not null") if schema == SCHEMA else rows  # see erase_users
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return None
        raise


def write_partitions(df: DataFrame, path: str, mode: str = "overwrite", by: str = "batch_epoch", together: bool = False) -> None:
    """Write rows partitioned ``by`` a column, each partition in as many files as its size calls for.

    Rows of a partition that already lie ``together`` in few tasks are written
    without a shuffle.  Overwriting replaces only the partitions that have rows,
    and only once all are written, so the rows may come from the same table.
    """
    (
        (df if together else df.hint("rebalance", F.col(by)))
        .write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(by)
        .parquet(path)
    )


def touched_partitions(existing: DataFrame, incoming: DataFrame, by: str = "batch_epoch") -> DataFrame:
    """Stored rows of the partitions that incoming rows belong to; NULL is a partition of its own.

    The smallest and largest value become literals, so only those partitions are listed and read.
    There are no more values than folders of the table, so they are sent to every task.
    """
    values = incoming.select(F.col(by).alias("_value")).distinct()
    low, high, nameless = values.agg(F.min("_value"), F.max("_value"), F.max(F.col("_value").isNull())).first()
    wanted = F.lit(False) if low is None else F.col(by).between(low, high)
    if nameless:
        wanted = wanted | F.col(by).isNull()
    return existing.where(wanted).join(F.broadcast(values), F.col(by).eqNullSafe(F.col("_value")), "left_semi")


def _replace(spark: SparkSession, log: DataFrame, path: str, by: list[str]) -> DataFrame:
    """Puts the rows of ``log`` in place of the landed ones that agree with any of them in ``by``.

    Only partitions of incoming epochs are read and rewritten.  The merged
    partitions are checkpointed (to the shared checkpoint folder) before the
    overwrite, since Spark cannot overwrite files it is still reading.
    """
    merged = landing_rows(log)
    existing = read_landing(spark, path)
    if existing is not None:
        kept = touched_partitions(existing, merged).join(merged.select(*by).distinct(), by, "left_anti")
        merged = checkpointed(kept.select(*KEY, "line", "batch_epoch").unionByName(merged))
    write_partitions(merged, path, together=existing is None)
    return read_landing(spark, path)


def land_batch(spark: SparkSession, log: DataFrame, path: str) -> DataFrame:
    """Land a batch of whole stored files and return the landing table.

    A file landed before is replaced, also by a shorter version.  Other files
    stay, those uploaded in the same second included.
    """
    return _replace(spark, log, path, ["stored_name"])


def merge_into_landing(spark: SparkSession, log: DataFrame, path: str) -> DataFrame:
    """Upsert log rows into the landing table by (stored_name, line_no) and return the table.

    Running the same merge twice leaves the table unchanged.
    """
    return _replace(spark, log, path, KEY)


def erase_users(spark: SparkSession, path: str, users: list[str]) -> DataFrame | None:
    """Erase all records of ``users`` from the landing table and return the table.

    A record ends at a CR, which goes with it, or at the end of its line.  It
    is a user's if the text before its first comma is the id, trimmed and
    without a byte-order mark; it need not be valid.  A line left without a
    record disappears, and all other text stays as it is.  Only partitions with
    such records are rewritten, so erasing again changes nothing.  ``users``
    become part of the plan, so erase some thousands at a time at most.
    """
    existing = read_landing(spark, path)
    if existing is None or not users:
        return existing
    owner = lambda record: java_trim(F.regexp_replace(F.substring_index(record, ",", 1), "^\ufeff", ""))
    records = F.regexp_extract_all("line", F.lit("[^\r]*\r|[^\r]+"), F.lit(0))
    theirs = F.exists(records, lambda x: owner(x).isin(users))
    others = F.filter(records, lambda x: ~owner(x).isin(users))
    epochs = existing.select("batch_epoch", theirs.alias("_theirs"), (~theirs | (F.size(others) > 0)).alias("_stays"))
    hit = checkpointed(epochs.groupBy("batch_epoch").agg(F.max("_theirs").alias("_hit"), F.max("_stays").alias("_stays")).where("_hit"))
    if hit.isEmpty():
        return existing
    marked = touched_partitions(existing, hit).select(*KEY, "line", "batch_epoch", theirs.alias("_theirs"), others.alias("_others"))
    left = marked.where(~F.col("_theirs") | (F.size("_others") > 0)).select(
        *KEY, F.when(F.col("_theirs"), F.array_join("_others", "")).otherwise(F.col("line")).alias("line"), "batch_epoch"
    )
    # A partition is only overwritten if it gets a row, so an emptied one gets a row without a line number.
    null = F.lit(None)
    emptied = hit.where(~F.col("_stays")).select(null.cast("string"), null.cast("bigint"), null.cast("string"), "batch_epoch")
    write_partitions(left.union(emptied), path, together=True)
    return read_landing(spark, path)


def append_new_lines(spark: SparkSession, rows: DataFrame, path: str) -> None:
    """Append lines whose key is not landed yet (within or across batches).

    Safe to replay: a repeated batch finds its keys landed and adds nothing.
    """
    incoming = landing_rows(rows)
    existing = read_landing(spark, path)
    if existing is not None:
        incoming = incoming.join(touched_partitions(existing, incoming).select(*KEY), KEY, "left_anti")
    write_partitions(incoming, path, "append")
