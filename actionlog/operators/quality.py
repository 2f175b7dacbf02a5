"""Data-quality counters, one-row job reports and quarantine tables.

Every job accounts for each record it reads: accepted records and the first
failed check of each rejected one.  The counters are computed by one global
aggregate of ``count_if`` columns (a single stage plus a one-row shuffle) and
unpivoted to ``(counter_group, counter, value)`` rows, zeros included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from actionlog.functions.log_format import STANDARD, LogFormat
from actionlog.functions.text import java_trim
from actionlog.operators.files import stored_uploads
from actionlog.operators.validate import COUNTER_GROUPS, PROFILES, validate, verdicts
from actionlog.operators.visitors import calendar_date

# Which rule set each job applies, and how the job counts bad code symbols:
# "units" adds one per bad symbol and keeps the record's good symbols, "record"
# drops the record and counts it once.  Match counters name the job's
# sequence counter.
JOBS = {
    "action_symbol_counts": dict(profile="code", char_code="units"),
    "daily_action_symbol_counts": dict(profile="code_dated", char_code="units"),
    "sequence_filter": dict(profile="code", char_code="record", match="SEQUENCE_01_FOUND"),
    "daily_sequence_counts": dict(profile="code_dated", char_code="record", match="SEQUENCE_01L_FOUND"),
    "daily_unique_visitors": dict(profile="visitor"),
    "hourly_resource_totals": dict(profile="hourly"),
    "daily_resource_totals": dict(profile="daily", valid_counter=False),
    "resource_cleaning": dict(profile="clean", valid_counter=False, always_zero=("OTHER_ERRORS",)),
}


def _n(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def counter_sums(job: str, reason: Column, bad_units: Column, matched: Column, rows: Column) -> dict[tuple[str, str], Column]:
    """The counters of ``job`` as sums by (group, counter), in the order they are reported.

    ``reason`` is the first failed check of a row, which stands for ``rows``
    records with ``bad_units`` bad symbols together; ``matched`` tells whether
    their code holds the sequence.
    """
    spec = JOBS[job]
    total = lambda value: F.coalesce(F.sum(value), F.lit(0)).cast("bigint")
    sums = {("INPUT", "RECORDS"): total(rows)}
    for name in PROFILES[spec["profile"]].counters:
        by_unit = name == "INVALID_CHAR_CODE" and spec.get("char_code") == "units"
        sums[COUNTER_GROUPS.get(name, "DATA_QUALITY"), name] = total(F.when(reason == name, bad_units if by_unit else rows))
    for name in spec.get("always_zero", ()):
        sums["DATA_QUALITY", name] = total(F.lit(0))
    if spec.get("valid_counter", True):
        sums["DATA_QUALITY", "VALID_RECORDS"] = total(F.when(reason.isNull(), rows))
    if "match" in spec:
        sums["STAT", spec["match"]] = total(F.when(reason.isNull() & matched, rows))
    return sums


def quality_counters(records: DataFrame, job: str, log_format: LogFormat = STANDARD) -> DataFrame:
    """The data-quality counters of ``job`` over ``records``.

    Rows: ``(INPUT, RECORDS, all records)``, one ``DATA_QUALITY`` row per check
    of the job's rule set (``STATS`` for ``INVALID_NUMBER``), ``VALID_RECORDS``
    where the job counts it, and the job's ``STAT`` match counter.  Columns:
    counter_group, counter, value.
    """
    v = validate(records, JOBS[job]["profile"], keep=("action_code", "bad_units"), log_format=log_format)
    bad_units = F.col("bad_units") if "bad_units" in v.columns else F.lit(0)
    sums = counter_sums(job, F.col("reject_reason"), bad_units, F.col("action_code").contains(log_format.sequence), F.lit(1))
    agg = v.agg(*[c.alias(f"_c{i}") for i, c in enumerate(sums.values())])
    pairs = [F.struct(F.lit(g).alias("counter_group"), F.lit(n).alias("counter"), F.col(f"_c{i}").alias("value"))
             for i, (g, n) in enumerate(sums)]
    return agg.select(F.inline(F.array(*pairs)))


def quarantine(records: DataFrame, profile: str) -> DataFrame:
    """Rejected records of a rule set, each with the first check it fails.

    Columns: stored_name, line_no, piece, line, reject_reason.  A narrow
    filter: written as a table, it sits beside the job's output.
    """
    v = validate(records, profile, keep=("stored_name", "line_no", "piece", "record"))
    return v.where(F.col("reject_reason").isNotNull()).select(
        "stored_name", "line_no", "piece", F.col("record").alias("line"), "reject_reason"
    )


def text_shape(text: Column) -> Column:
    """What is left of a text without its words: a for one with a letter, 9 for a number, single spaces."""
    words = F.regexp_replace(java_trim(text), "(?<![\\p{L}\\p{Nd}])\\p{Nd}*+\\p{L}[\\p{L}\\p{Nd}]*+", "a")
    return F.regexp_replace(F.regexp_replace(words, "\\p{Nd}++", "9"), "\\p{IsWhite_Space}++", " ")


def rejected_line_shapes(records: DataFrame, profile: str = "hourly") -> DataFrame:
    """Rejected records grouped by the shape of their text.

    Records are counted by file first, within each task, so a shape that
    most of them have is no large group.  Columns: reject_reason, shape,
    records, stored_files, example (the text of any one of them).
    """
    shaped = quarantine(records, profile).select("reject_reason", text_shape(F.col("line")).alias("shape"), "stored_name", "line")
    per_file = shaped.groupBy("reject_reason", "shape", "stored_name").agg(F.count(F.lit(1)).alias("n"), F.any_value("line").alias("example"))
    return per_file.groupBy("reject_reason", "shape").agg(
        F.sum("n").alias("records"), F.count(F.lit(1)).alias("stored_files"), F.any_value("example").alias("example")
    )


def daily_quality_trend(records: DataFrame, lf_records: DataFrame) -> DataFrame:
    """Rejected records per rule set, date and first failed check.

    The clean rule set reads ``lf_records``, the others ``records``.  A date that
    is no real calendar day written YYYY-MM-DD counts as NULL.  Columns: rule_set,
    event_date, reject_reason, rejected, records (all that were read of that date).
    """
    judged = None
    for rows, names in ((records, tuple(n for n in PROFILES if n != "clean")), (lf_records, ("clean",))):
        reasons = [F.struct(F.lit(n).alias("rule_set"), F.col(f"{n}.reject_reason").alias("reject_reason")) for n in names]
        part = verdicts(rows, names).select("event_date", F.inline(F.array(*reasons)))
        judged = part if judged is None else judged.union(part)
    date = F.when(calendar_date(F.col("event_date")).isNotNull(), F.col("event_date")).alias("event_date")
    cells = judged.groupBy("rule_set", date, "reject_reason").agg(F.count(F.lit(1)).alias("rejected"))
    every = F.sum("rejected").over(Window.partitionBy("rule_set", "event_date"))
    return cells.withColumn("records", every).where(F.col("reject_reason").isNotNull())


def symbol_count_report(records: DataFrame) -> DataFrame:
    """Report of the per-date symbol count job.

    ``other_errors = input - valid - invalid_char_codes`` mixes symbols with
    records and may be negative.  Columns: input_records, valid_records,
    invalid_char_codes, other_errors, invalid_char_records.
    """
    v = validate(records, "code_dated", keep=("bad_units",))
    reason = F.col("reject_reason")
    agg = v.agg(
        F.count(F.lit(1)).alias("input_records"),
        _n(reason.isNull()).alias("valid_records"),
        F.coalesce(F.sum(F.when(reason == "INVALID_CHAR_CODE", F.col("bad_units"))), F.lit(0))
        .cast("bigint")
        .alias("invalid_char_codes"),
        _n(reason == "INVALID_CHAR_CODE").alias("invalid_char_records"),
    )
    return agg.select(
        "input_records",
        "valid_records",
        "invalid_char_codes",
        (F.col("input_records") - F.col("valid_records") - F.col("invalid_char_codes")).alias("other_errors"),
        "invalid_char_records",
    )


def _match_report(records: DataFrame, profile: str, log_format: LogFormat) -> DataFrame:
    v = validate(records, profile, keep=("action_code",), log_format=log_format)
    reason = F.col("reject_reason")
    return v.agg(
        F.count(F.lit(1)).alias("input_records"),
        _n(reason.isNull()).alias("valid_records"),
        _n(reason.isNull() & F.col("action_code").contains(log_format.sequence)).alias("matched_records"),
    )


def sequence_filter_report(records: DataFrame, log_format: LogFormat = STANDARD) -> DataFrame:
    """Report of the sequence filter (records ending at LF).

    Columns: input_records, valid_records, matched_records.
    """
    return _match_report(records, "code", log_format)


def sequence_count_report(records: DataFrame, log_format: LogFormat = STANDARD) -> DataFrame:
    """Report of the per-date sequence count job.

    Columns: input_records, valid_records, matched_records, unmatched_records.
    """
    r = _match_report(records, "code_dated", log_format)
    return r.select("*", (F.col("valid_records") - F.col("matched_records")).alias("unmatched_records"))


def hourly_resource_report(records: DataFrame) -> DataFrame:
    """Report of the hourly totals job.

    Columns: input_records, valid_records, skipped_records.
    """
    v = validate(records, "hourly", keep=())
    r = v.agg(F.count(F.lit(1)).alias("input_records"), _n(F.col("reject_reason").isNull()).alias("valid_records"))
    return r.select("*", (F.col("input_records") - F.col("valid_records")).alias("skipped_records"))


def cleaning_report(records: DataFrame) -> DataFrame:
    """Report of resource cleaning (records ending at LF).

    ``retention_pct = output * 100 / input``, rounded half up to two decimals,
    NULL for empty input.  Columns: input_records, output_records,
    filtered_records, invalid_ratio_records, retention_pct.
    """
    v = validate(records, "clean", keep=())
    reason = F.col("reject_reason")
    r = v.agg(
        F.count(F.lit(1)).alias("input_records"),
        _n(reason.isNull()).alias("output_records"),
        _n(reason == "INVALID_RESOURCE_RATIO").alias("invalid_ratio_records"),
    )
    pct = F.round(F.try_divide(F.col("output_records").cast("decimal(38,10)") * 100, F.col("input_records")), 2)
    return r.select(
        "input_records",
        "output_records",
        (F.col("input_records") - F.col("output_records")).alias("filtered_records"),
        "invalid_ratio_records",
        pct.cast("double").alias("retention_pct"),
    )


HOURLY_REASONS = PROFILES["hourly"].counters


def file_quality_report(records: DataFrame) -> DataFrame:
    """Per stored file: records, accepted records and one column per rejection.

    Columns: stored_name, records, valid_records, empty_lines,
    invalid_field_count, missing_date_time, invalid_time_format,
    number_format_error, invalid_resource_value.
    """
    v = validate(records, "hourly", keep=("stored_name",))
    reason = F.col("reject_reason")
    return v.groupBy("stored_name").agg(
        F.count(F.lit(1)).alias("records"),
        _n(reason.isNull()).alias("valid_records"),
        *[_n(reason == name).alias(name.lower()) for name in HOURLY_REASONS],
    )


def host_quality_report(records: DataFrame, uploads: DataFrame) -> DataFrame:
    """``file_quality_report`` per uploading host; files without a known host form a group of their own.

    Records are summed per file first, so the join sees one row a file.
    Columns: client_host, stored_files, then as ``file_quality_report``.
    """
    per_file = file_quality_report(records)
    hosts = stored_uploads(uploads).select("stored_name", "client_host")
    counts = [c for c in per_file.columns if c != "stored_name"]
    return per_file.join(hosts, "stored_name", "left").groupBy("client_host").agg(
        F.count(F.lit(1)).alias("stored_files"), *[F.sum(c).alias(c) for c in counts]
    )
