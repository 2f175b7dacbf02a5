"""Aggregations over log records: symbols, sequences, visitors and resources.

Each function takes the records of ``sources.records.log_records`` (or of
``read_log_text``) and returns a small result DataFrame.  Every aggregation is
a plain ``groupBy``: Spark aggregates partially before the shuffle, so a hot
key (one scripted user writes about a tenth of all records) reaches the
exchange as one partial row per task, never as its raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from actionlog.functions.amounts import total
from actionlog.functions.log_format import STANDARD, LogFormat
from actionlog.operators.validate import validate

_SYMBOL_STAGE = ("INVALID_CHAR_CODE",)


def symbol_tallies(code: Column, symbols: str) -> list[Column]:
    """One column per symbol: how often it occurs in ``code``."""
    return [
        (F.length(code) - F.length(F.replace(code, F.lit(s), F.lit("")))).alias(f"_s{i}") for i, s in enumerate(symbols)
    ]


def summed_tallies(symbols: str) -> list[Column]:
    return [F.sum(f"_s{i}").alias(f"_s{i}") for i in range(len(symbols))]


def tallied_symbols(sums: DataFrame, ids: list[str], symbols: str) -> DataFrame:
    """A row for each symbol that occurs, from a row of sums."""
    counts = [F.struct(F.lit(s).alias("symbol"), F.col(f"_s{i}").cast("bigint").alias("n")) for i, s in enumerate(symbols)]
    return sums.select(*ids, F.inline(F.array(*counts))).where(F.col("n") > 0)


def _counted_codes(records: DataFrame, profile: str, log_format: LogFormat) -> DataFrame:
    """Records whose code has the right length; bad symbols do not exclude them."""
    v = validate(records, profile, keep=("event_date", "action_code"), log_format=log_format)
    return v.where(F.col("reject_reason").isNull() | F.col("reject_reason").isin(*_SYMBOL_STAGE))


def action_symbol_counts(records: DataFrame, log_format: LogFormat = STANDARD) -> DataFrame:
    """Occurrences of each single action symbol over codes of valid length.

    ``0101`` adds 2 to ``0`` and 2 to ``1``; a code with bad symbols still adds
    its good ones.  One global aggregate of sixteen sums (no explode), then an
    unpivot of the one-row result: the shuffle carries one row per task.
    Columns: symbol, n.
    """
    codes = _counted_codes(records, "code", log_format)
    tallies = codes.select(*symbol_tallies(F.col("action_code"), log_format.symbols))
    return tallied_symbols(tallies.agg(*summed_tallies(log_format.symbols)), [], log_format.symbols)


def daily_action_symbol_counts(records: DataFrame, log_format: LogFormat = STANDARD) -> DataFrame:
    """Symbol occurrences per event date over dated codes of valid length.

    The date is text as found and never parsed.  Columns: event_date, symbol, n.
    """
    codes = _counted_codes(records, "code_dated", log_format)
    tallies = codes.select("event_date", *symbol_tallies(F.col("action_code"), log_format.symbols))
    sums = tallies.groupBy("event_date").agg(*summed_tallies(log_format.symbols))
    return tallied_symbols(sums, ["event_date"], log_format.symbols)


def daily_symbol_share(records: DataFrame) -> DataFrame:
    """Each symbol's share of all counted symbols of its date.

    Columns: event_date, symbol, n, share.  The window runs over the per-date
    result (at most sixteen rows a date), not over records.
    """
    counts = daily_action_symbol_counts(records)
    totals = counts.groupBy("event_date").agg(F.sum("n").alias("_total"))
    return counts.join(totals, "event_date").select(
        "event_date", "symbol", "n", (F.col("n") / F.col("_total")).cast("double").alias("share")
    )


def daily_sequence_counts(records: DataFrame, log_format: LogFormat = STANDARD) -> DataFrame:
    """Valid dated records per date whose code contains the format's sequence.

    A record counts once however often the sequence occurs in its code.
    Columns: event_date, n.
    """
    valid = validate(records, "code_dated", keep=("event_date", "action_code"), log_format=log_format).where(
        F.col("reject_reason").isNull()
    )
    return (
        valid.where(F.col("action_code").contains(log_format.sequence))
        .groupBy("event_date")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def action_code_counts(records: DataFrame) -> DataFrame:
    """Records per whole four-symbol code among fully valid codes.

    Columns: action_code, n.
    """
    valid = validate(records, "code", keep=("action_code",)).where(F.col("reject_reason").isNull())
    return valid.groupBy("action_code").agg(F.count(F.lit(1)).alias("n"))


def symbol_pair_counts(records: DataFrame) -> DataFrame:
    """Valid records per ordered pair of adjacent symbols in their code.

    A record adds at most once to a pair.  Codes are counted first, then each
    distinct code is expanded to its (at most three) pairs, so the explode
    runs over at most 65,536 codes per task instead of every record.
    Columns: first_symbol, second_symbol, n.
    """
    codes = action_code_counts(records)
    code = F.col("action_code")
    pairs = F.array_distinct(F.array(*[F.substring(code, i, 2) for i in (1, 2, 3)]))
    return (
        codes.select(F.explode(pairs).alias("_pair"), "n")
        .groupBy("_pair")
        .agg(F.sum("n").alias("n"))
        .select(
            F.substring("_pair", 1, 1).alias("first_symbol"),
            F.substring("_pair", 2, 1).alias("second_symbol"),
            F.col("n").cast("bigint").alias("n"),
        )
    )


def daily_unique_visitors(records: DataFrame, log_format: LogFormat = STANDARD) -> DataFrame:
    """Exact distinct user texts per event date.

    ``count_distinct`` is planned as a partial de-duplication on (date, user)
    before the shuffle, so per-date state never sits in one task's memory.
    Columns: event_date, unique_visitors.
    """
    valid = validate(records, "visitor", keep=("user_id", "event_date"), log_format=log_format).where(
        F.col("reject_reason").isNull()
    )
    return valid.groupBy("event_date").agg(F.count_distinct("user_id").alias("unique_visitors"))


def daily_resource_totals(records: DataFrame, log_format: LogFormat = STANDARD) -> DataFrame:
    """Used, and returned of flagged records, summed per event date.

    Records are not trimmed; negative amounts count; an empty date is its own
    group.  Columns: event_date, total_used, total_returned.
    """
    valid = validate(records, "daily", keep=("event_date", "used", "returned"), log_format=log_format).where(
        F.col("reject_reason").isNull()
    )
    return valid.groupBy("event_date").agg(
        total("used").alias("total_used"), total("returned").alias("total_returned")
    )


def hourly_accepted(records: DataFrame, keep: tuple[str, ...], log_format: LogFormat = STANDARD) -> DataFrame:
    """Records the hourly totals job accepts, narrowed to ``keep``."""
    return validate(records, "hourly", keep=keep, log_format=log_format).where(F.col("reject_reason").isNull())


def hourly_resource_totals(records: DataFrame, log_format: LogFormat = STANDARD) -> DataFrame:
    """Used and returned summed per event date and hour over valid records.

    The flag is ignored and negative amounts are rejected.  Columns:
    event_date, event_hour, total_used, total_returned.
    """
    valid = hourly_accepted(records, ("event_date", "event_hour", "used", "returned"), log_format)
    return valid.groupBy("event_date", "event_hour").agg(
        total("used").alias("total_used"), total("returned").alias("total_returned")
    )
