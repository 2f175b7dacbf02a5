"""Runs any of the eight log jobs together, reading the log once for each line-end rule.

Six jobs end records at CR or LF.  One pass judges each record by all their
rule sets and sums it into cells: by date, hour and verdicts for sums and
counters, by date and user for visitors.  The cells are kept in the shared
folder, and every result and counter comes from them.  The two filters end
records at LF only and keep lines; one pass writes the lines of both and counts
as it writes.

Counters of the first pass are part of the shuffled sums and not observed
metrics, as those would count a task again that runs again after an executor
is lost.  The second pass has no shuffle, so what it observes is counted once.
"""

from __future__ import annotations

from collections.abc import Iterable
from decimal import ROUND_HALF_UP, Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from actionlog.functions.amounts import exact_sum, total
from actionlog.functions.log_format import STANDARD, LogFormat
from actionlog.operators.aggregates import summed_tallies, symbol_tallies, tallied_symbols
from actionlog.operators.quality import JOBS, counter_sums
from actionlog.operators.validate import verdicts
from actionlog.session import checkpointed
from actionlog.sources.sinks import report_lines

#: Key columns and number of files of each result; filters keep lines as they are.
RESULTS = {
    "action_symbol_counts": (["symbol"], 1),
    "daily_action_symbol_counts": (["event_date", "symbol"], 1),
    "daily_sequence_counts": (["event_date"], 1),
    "daily_unique_visitors": (["event_date"], 3),
    "daily_resource_totals": (["event_date"], 1),
    "hourly_resource_totals": (["event_date", "event_hour"], 6),
}
FILTERS = ("sequence_filter", "resource_cleaning")

REPORT = "job string, counter_group string, counter string, value bigint"

_COUNTED_CODE = "INVALID_CHAR_CODE"  # the one failure after which a code's good symbols still count


def _reason(job: str) -> Column:
    return F.col(f"_{JOBS[job]['profile']}")


def _rule_sets(jobs: Iterable[str]) -> tuple[str, ...]:
    return tuple(dict.fromkeys(JOBS[job]["profile"] for job in jobs))


def summary_cells(records: DataFrame, jobs: Iterable[str], log_format: LogFormat = STANDARD) -> DataFrame:
    """Sums of all records from which the results and counters of ``jobs`` follow.

    A cell has a date, an hour where the hourly totals accept it, the verdict
    of each rule set (_code, ...) and whether the code holds the sequence.
    Cells with ``_visitors`` count the distinct users of a date instead.

    Until they are counted, each user of a date has a row in the task's memory
    with room for every sum.  So both totals share their sums, as a cell knows
    whether its records are valid and flagged, and what users don't have is one
    column.
    """
    profiles = _rule_sets(jobs)
    judged = verdicts(records, profiles, log_format)
    date = F.coalesce("event_date", F.lit(""))
    null = F.lit(None)
    codes = [name for name in ("code", "code_dated") if name in profiles]
    counted = reduce(Column.__or__, [F.col(f"{c}.reject_reason").isNull() | (F.col(f"{c}.reject_reason") == _COUNTED_CODE) for c in codes], F.lit(False))
    totals = [name for name in ("hourly", "daily") if name in profiles]
    hour = F.when(F.col("hourly.reject_reason").isNull(), F.col("hourly.event_hour")) if "hourly" in profiles else null
    cell = {
        "event_hour": hour.cast("string"), **{f"_{name}": F.col(f"{name}.reject_reason") for name in profiles},
        "_matched": F.coalesce(F.col("action_code").contains(log_format.sequence), F.lit(False)) & counted,
        "_flagged": F.coalesce("daily.is_returned", F.lit(False)) if "daily" in profiles else F.lit(False),
    }
    record = {
        "event_date": date, "_cell": F.struct(*[c.alias(name) for name, c in cell.items()]), "_user": null.cast("string"),
        "_code_text": F.when(counted, F.col("action_code")).otherwise(""), "_bad_units": F.col(f"{codes[0]}.bad_units") if codes else F.lit(0),
        **{f"_{field}": F.col(f"{totals[0]}.{field}") for field in ("used", "returned") if totals},
    }
    rows = [F.struct(*[c.alias(name) for name, c in record.items()])]
    if "visitor" in profiles:
        visit = {"event_date": date, "_user": F.col("user_id")}
        seen = F.struct(*[visit.get(name, null).alias(name) for name in record])
        rows.append(F.when(F.col("visitor.reject_reason").isNull(), seen))
    # Dropping the nulls afterwards keeps this step compiled, which array_compact would not.
    narrow = judged.select(F.explode(F.array(*rows)).alias("_row")).where("_row is not null").select("_row.*")
    amounts = ["_used", "_returned"] if totals else []
    tallies = symbol_tallies(F.col("_code_text"), log_format.symbols) if codes else []
    sums = narrow.select("event_date", "_cell", "_user", "_bad_units", *amounts, *tallies).groupBy("event_date", "_cell", "_user").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("_bad_units").alias("_bad_units"),
        *[exact_sum(c).alias(c) for c in amounts], *(summed_tallies(log_format.symbols) if codes else []),
    )
    merged = sums.groupBy("event_date", "_cell", F.col("_user").isNotNull().alias("_visitors")).agg(
        F.count(F.lit(1)).alias("_users"), F.sum("_rows").alias("_rows"), F.sum("_bad_units").alias("_bad_units"),
        *[exact_sum(c).alias(c) for c in amounts], *(summed_tallies(log_format.symbols) if codes else []),
    )
    return merged.select("*", "_cell.*").drop("_cell")


def result_from_cells(cells: DataFrame, job: str, log_format: LogFormat = STANDARD) -> DataFrame:
    """The result of one job, with the columns that the job has by itself."""
    own = cells.where(~F.col("_visitors"))
    if job == "daily_unique_visitors":
        return cells.where("_visitors").select("event_date", F.col("_users").alias("unique_visitors"))
    reason = _reason(job)
    if job.endswith("symbol_counts"):
        by = [] if job == "action_symbol_counts" else ["event_date"]
        sums = own.where(reason.isNull() | (reason == _COUNTED_CODE)).groupBy(*by).agg(*summed_tallies(log_format.symbols))
        return tallied_symbols(sums, by, log_format.symbols)
    valid = own.where(reason.isNull())
    if job == "daily_sequence_counts":
        return valid.where("_matched").groupBy("event_date").agg(F.sum("_rows").alias("n"))
    if job == "daily_resource_totals":  # returned amounts count only where flagged
        valid = valid.withColumn("_returned", F.when(F.col("_flagged"), F.col("_returned")).otherwise(0))
    return valid.groupBy(*RESULTS[job][0]).agg(total("_used").alias("total_used"), total("_returned").alias("total_returned"))


def _counters_from_cells(cells: DataFrame, jobs: list[str]) -> list[tuple]:
    sums = {
        (job, *name): c for job in jobs
        for name, c in counter_sums(job, _reason(job), F.col("_bad_units"), F.col("_matched"), F.col("_rows")).items()
    }
    values = cells.where(~F.col("_visitors")).agg(*[c.alias(f"_c{i}") for i, c in enumerate(sums.values())]).first()
    return [(*name, value) for name, value in zip(sums, values, strict=True)]


def _write_filters(lf_records: DataFrame, jobs: list[str], output: str, by_job: bool, log_format: LogFormat) -> list[tuple]:
    """Writes the kept lines of the filters in one pass and returns their counters."""
    judged = verdicts(lf_records, _rule_sets(jobs), log_format)
    matched = F.coalesce(F.col("action_code").contains(log_format.sequence), F.lit(False))
    reason = {job: F.col(f"{JOBS[job]['profile']}.reject_reason") for job in jobs}
    keeps = {job: reason[job].isNull() & (matched if job == "sequence_filter" else F.lit(True)) for job in jobs}
    sums = {}
    for job in jobs:
        for name, c in counter_sums(job, reason[job], F.lit(0), matched, F.lit(1)).items():
            sums[job, *name] = c
        sums[job, "OUTPUT", "RECORDS"] = F.count_if(keeps[job])
    counted = Observation()
    seen = judged.observe(counted, *[c.alias(f"_c{i}") for i, c in enumerate(sums.values())])
    kept = F.array(*[F.when(keeps[job], F.lit(job)) for job in jobs])
    lines = seen.select(F.explode(kept).alias("job"), F.col("record").alias("line")).where("job is not null")
    writer = lines.write if by_job else lines.select("line").write
    (writer.partitionBy("job") if by_job else writer).mode("errorifexists").text(output)
    return [(*name, counted.get[f"_c{i}"]) for i, name in enumerate(sums)]


def run_jobs(
    records: DataFrame | None, lf_records: DataFrame | None, output: str, jobs: Iterable[str] = tuple(JOBS), log_format: LogFormat = STANDARD
) -> DataFrame:
    """Runs ``jobs``, writes each result under ``output`` and returns their counters.

    ``records`` are read under the default line-end rule and ``lf_records``
    under the LF rule; either may be None if no job needs it.  A single job
    writes to ``output`` itself, several to ``output/job=<name>``, so that
    reading ``output`` as text gives all lines with their job.  Fails when
    ``output`` exists.  Columns: job, counter_group, counter, value; besides
    the data-quality counters each job has (OUTPUT, RECORDS), the rows of its
    result.
    """
    jobs = list(jobs)
    spark = (records if lf_records is None else lf_records).sparkSession
    summed, filters = [job for job in jobs if job in RESULTS], [job for job in jobs if job in FILTERS]
    several = len(jobs) > 1
    folder = lambda job: f"{output.rstrip('/')}/job={job}" if several else output
    counters: list[tuple] = []
    cells = checkpointed(summary_cells(records, summed, log_format)) if summed else None
    if filters:
        counters += _write_filters(lf_records, filters, output, several, log_format)
        for job in filters if several else []:  # a filter that keeps no line still gets its folder
            spark.createDataFrame([], "line string").write.mode("ignore").text(folder(job))
    if summed:
        counters += _counters_from_cells(cells, summed)
    for job in summed:
        keys, files = RESULTS[job]
        written = Observation()
        lines = report_lines(result_from_cells(cells, job, log_format), keys, files).observe(written, F.count(F.lit(1)).alias("n"))
        lines.write.mode("errorifexists").text(folder(job))
        counters.append((job, "OUTPUT", "RECORDS", written.get["n"]))
    return spark.createDataFrame(sorted(counters, key=lambda row: jobs.index(row[0])), REPORT)


def job_report(job: str, counters: dict[tuple[str, str], int]) -> dict[str, int | float | None]:
    """The report that a job prints, from its counters by (group, counter); empty for jobs without one."""
    by_name = {name: value for (group, name), value in counters.items() if group != "OUTPUT"}
    read, valid = by_name["RECORDS"], by_name.get("VALID_RECORDS", 0)
    if job == "daily_action_symbol_counts":
        bad = by_name["INVALID_CHAR_CODE"]
        others = sum(by_name[name] for name in ("EMPTY_LINES", "INVALID_FIELD_COUNT", "MISSING_DATE", "INVALID_CODE_LENGTH"))
        return {"input_records": read, "valid_records": valid, "invalid_char_codes": bad, "other_errors": read - valid - bad, "invalid_char_records": read - valid - others}
    if job == "sequence_filter":
        return {"input_records": read, "valid_records": valid, "matched_records": by_name["SEQUENCE_01_FOUND"]}
    if job == "daily_sequence_counts":
        matched = by_name["SEQUENCE_01L_FOUND"]
        return {"input_records": read, "valid_records": valid, "matched_records": matched, "unmatched_records": valid - matched}
    if job == "hourly_resource_totals":
        return {"input_records": read, "valid_records": valid, "skipped_records": read - valid}
    if job == "resource_cleaning":
        kept = counters["OUTPUT", "RECORDS"]
        share = float((Decimal(100 * kept) / read).quantize(Decimal("0.01"), ROUND_HALF_UP)) if read else None
        return {"input_records": read, "output_records": kept, "filtered_records": read - kept, "invalid_ratio_records": by_name["INVALID_RESOURCE_RATIO"], "retention_pct": share}
    return {}
