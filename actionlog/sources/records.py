"""Reading raw log text into one row per record.

Two line-end rules are in use.  Most jobs end a record at CR, LF or CR LF; the
two filter jobs end it at LF only, so a CR stays at the end of their records.

The landed log table (``stored_name``, ``line_no``, ``line``) keeps each stored
line as it was split at LF.  Under the default rule a stored line is split
again at every CR (a final CR only ends the last record), which also unpacks
lines written by CR-only writers into their records.  ``piece`` is the
1-based position of a record within its stored line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from actionlog.functions.text import strip_bom

DEFAULT = "default"
LF = "lf"

RECORD_COLUMNS = ("stored_name", "line_no", "piece", "record")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_action_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed log: one row per stored line (stored_name, line_no, line)."""
    return read_table(spark, tables_dir, "action_log")


def _cr_pieces(line: Column) -> Column:
    # A final CR only ends the last record, so drop it before splitting.
    return F.split(F.regexp_replace(line, "\r\\z", ""), "\r", -1)


def log_records(log: DataFrame, line_sep: str = DEFAULT) -> DataFrame:
    """One row per record of the landed log, blank records kept.

    ``line_sep`` is ``"default"`` (records end at CR, LF or CR LF) or ``"lf"``
    (records end at LF only, CRs kept).  A U+FEFF at the start of a file's
    first line is dropped.  Repeated rows give repeated records.  The split is
    a narrow ``posexplode``: no shuffle, and one pass over each line.
    """
    line = strip_bom(F.col("line"), F.col("line_no"))
    if line_sep == LF:
        return log.select("stored_name", "line_no", F.lit(1).alias("piece"), line.alias("record"))
    if line_sep != DEFAULT:
        raise ValueError(f"line_sep must be {DEFAULT!r} or {LF!r}, not {line_sep!r}")
    return _explode_pieces(log.select("stored_name", "line_no", line.alias("line")))


def _explode_pieces(lines: DataFrame) -> DataFrame:
    return lines.select(
        "stored_name", "line_no", F.posexplode(_cr_pieces(F.col("line"))).alias("pos", "record")
    ).select("stored_name", "line_no", (F.col("pos") + 1).cast("int").alias("piece"), "record")


def split_at_cr(lf_records: DataFrame) -> DataFrame:
    """Re-read LF-ended records (for example a filter's kept lines) at CR.

    Each record is split at every CR, a final CR only ending it, as the
    default rule reads a line.  The byte-order mark was already dropped.
    """
    return _explode_pieces(lf_records.select("stored_name", "line_no", F.col("record").alias("line")))


def read_log_text(spark: SparkSession, path: str, line_sep: str | None = None) -> DataFrame:
    """Records of text files (a file, folder or glob), blank records kept.

    With ``line_sep=None`` records end at CR, LF or CR LF; with ``"\\n"`` at LF
    only.  Spark's text reader drops a byte-order mark at the start of a file.
    ``stored_name`` is the file name; ``line_no`` is not known for text input.
    """
    reader = spark.read.format("text")
    if line_sep is not None:
        reader = reader.option("lineSep", line_sep)
    df = reader.load(path)
    return df.select(
        F.col("_metadata.file_name").alias("stored_name"),
        F.lit(None).cast("bigint").alias("line_no"),
        F.lit(1).alias("piece"),
        F.col("value").alias("record"),
    )
