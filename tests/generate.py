"""Reproducible synthetic action logs, as a table or as a stream.

Every value of row ``id`` is drawn from ``xxhash64(seed, id, tag)``, so a row
does not depend on partitioning, on the number of tasks or on which batch of
a stream produced it.  Value ranges follow the log format:

* user id: 6 distinct digits (may start with 0), kept as text;
* date and time: ``start`` plus ``id / rows_per_second`` seconds;
* action code: 4 distinct symbols of ``0123456789lmnopq``;
* used: uniform integer in [-9999, 9999999];
* flag: ``True`` or ``False`` with even odds;
* returned: uniform in [1, used] when flagged, else 0.  A flagged row whose
  used amount is below 1 gets a false flag and 0 instead.

Draws without replacement sort the candidate symbols by a per-row hash and
keep the first k, all inside one projection (no UDF, no explode).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from actionlog.functions.log_format import STANDARD

DIGITS = "0123456789"
USED_MIN, USED_MAX = -9999, 9999999


def _hash(seed: int, tag: str, *extra: Column) -> Column:
    return F.xxhash64(F.lit(seed), F.col("id"), F.lit(tag), *extra)


def _uniform(seed: int, tag: str, low: int | Column, high: int | Column) -> Column:
    """Uniform integer in [low, high] for row ``id``."""
    span = (F.lit(high) if isinstance(high, int) else high) - low + 1
    return F.lit(low) + F.pmod(_hash(seed, tag), span)


def _distinct_symbols(seed: int, tag: str, alphabet: str, k: int) -> Column:
    keyed = F.array_sort(
        F.array(*[F.struct(_hash(seed, tag, F.lit(s)).alias("k"), F.lit(s).alias("s")) for s in alphabet])
    )
    return F.concat(*[F.element_at(keyed, i + 1)["s"] for i in range(k)])


def log_columns(ids: DataFrame, seed: int, start: str, rows_per_second: int) -> DataFrame:
    """The seven log fields (and ``line``) for a frame with a bigint ``id``."""
    ts = F.timestamp_add(
        "SECOND", F.floor(F.col("id") / F.lit(rows_per_second)), F.lit(start).cast("timestamp_ntz")
    )
    used = _uniform(seed, "used", USED_MIN, USED_MAX)
    coin = F.pmod(_hash(seed, "flag"), F.lit(2)) == 1
    flagged = coin & (used >= 1)
    returned = F.when(flagged, F.lit(1) + F.pmod(_hash(seed, "returned"), F.greatest(used, F.lit(1)))).otherwise(
        F.lit(0)
    )
    df = ids.select(
        "id",
        _distinct_symbols(seed, "user", DIGITS, 6).alias("user_id"),
        F.date_format(ts, "yyyy-MM-dd").alias("event_date"),
        F.date_format(ts, "HH:mm:ss").alias("event_time"),
        _distinct_symbols(seed, "code", STANDARD.symbols, STANDARD.code_length).alias("action_code"),
        used.cast("bigint").alias("used"),
        flagged.alias("is_returned"),
        returned.cast("bigint").alias("returned"),
    )
    line = F.concat_ws(
        ",",
        "user_id",
        "event_date",
        "event_time",
        "action_code",
        F.col("used").cast("string"),
        F.when(F.col("is_returned"), F.lit("True")).otherwise(F.lit("False")),
        F.col("returned").cast("string"),
    )
    return df.select("*", line.alias("line"))


def generate_logs(
    spark: SparkSession,
    n: int,
    seed: int,
    start: str = "2026-03-01 00:00:00",
    rows_per_second: int = 20,
    partitions: int | None = None,
) -> DataFrame:
    """``n`` synthetic log rows.  Columns: id, the seven fields, line."""
    return log_columns(spark.range(0, n, 1, partitions), seed, start, rows_per_second)


def as_landed_log(generated: DataFrame, stored_name: str) -> DataFrame:
    """Generated rows as one stored file of the landed log (line_no = id + 1)."""
    return generated.select(
        F.lit(stored_name).alias("stored_name"), (F.col("id") + 1).alias("line_no"), "line"
    )


def stream_logs(
    spark: SparkSession,
    path: str,
    checkpoint: str,
    seed: int,
    rows_per_second: int = 20,
    start: str = "2026-03-01 00:00:00",
    source: str = "rate",
    once: bool = False,
) -> StreamingQuery:
    """A restartable stream of generated log lines into text files under ``path``.

    The rate source numbers rows 0, 1, 2, ... and its offsets live in the
    checkpoint, so a restarted stream continues with the next id and writes
    exactly the lines ``generate_logs`` gives for those ids.  ``source`` may be
    ``"rate-micro-batch"`` for a fixed number of rows per batch.
    """
    reader = spark.readStream.format(source)
    if source == "rate":
        reader = reader.option("rowsPerSecond", rows_per_second)
    else:
        reader = reader.option("rowsPerBatch", rows_per_second)
    ids = reader.load().select(F.col("value").alias("id"))
    lines = log_columns(ids, seed, start, rows_per_second).select("line")
    writer = lines.writeStream.format("text").option("path", path).option("checkpointLocation", checkpoint)
    writer = writer.trigger(once=True) if once else writer.trigger(processingTime="1 second")
    return writer.start()
