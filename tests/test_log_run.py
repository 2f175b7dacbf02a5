"""All jobs in one run equal the jobs by themselves, in results, counters and reports."""

import os
import re

import pytest

import golden
from actionlog.functions.log_format import LogFormat
from actionlog.operators import aggregates as A
from actionlog.operators import filters, quality
from actionlog.plans import log_run
from actionlog.plans.cli import main, run_on_text
from actionlog.sources.records import LF, log_records, read_action_log
from actionlog.sources.sinks import report_lines

SINGLE = {name: getattr(A, name) for name in log_run.RESULTS} | {name: getattr(filters, name) for name in log_run.FILTERS}
REPORTS = {
    "daily_action_symbol_counts": quality.symbol_count_report,
    "sequence_filter": quality.sequence_filter_report,
    "daily_sequence_counts": quality.sequence_count_report,
    "hourly_resource_totals": quality.hourly_resource_report,
    "resource_cleaning": quality.cleaning_report,
}


def compare(spark, records, lf_records, output, log_format=LogFormat()):
    report = [tuple(r) for r in log_run.run_jobs(records, lf_records, output, log_format=log_format).collect()]
    written = {}
    for job, line in spark.read.option("lineSep", "\n").text(output).select("job", "value").collect():
        written.setdefault(job, []).append(line)
    want = []
    for job, (keys, _) in {**log_run.RESULTS, **dict.fromkeys(log_run.FILTERS, (None, 0))}.items():
        result = SINGLE[job](lf_records if job in log_run.FILTERS else records, log_format)
        lines = [r[0] for r in (report_lines(result, keys) if keys else result).collect()]
        assert sorted(written.get(job, [])) == sorted(lines), job
        counters = quality.quality_counters(lf_records if job in log_run.FILTERS else records, job, log_format)
        own = [(job, *r) for r in counters.collect()] + [(job, "OUTPUT", "RECORDS", len(lines))]
        want += own
        if job in REPORTS and log_format == LogFormat():
            line = REPORTS[job](lf_records if job in log_run.FILTERS else records).first().asDict()
            assert log_run.job_report(job, {r[1:3]: r[3] for r in own}) == line
    assert sorted(report) == sorted(want)
    assert list(dict.fromkeys(r[0] for r in report)) == list(quality.JOBS)
    return report


def test_equals_the_jobs_by_themselves(spark, data_dir, scratch):
    log = read_action_log(spark, f"{data_dir}/odd")
    assert len(compare(spark, log_records(log), log_records(log, LF), f"{scratch}/odd")) == 57
    log = golden.golden_log(spark)
    compare(spark, log_records(log), log_records(log, LF), f"{scratch}/golden")
    with pytest.raises(Exception, match="ALREADY_EXISTS"):
        log_run.run_jobs(log_records(log), log_records(log, LF), f"{scratch}/golden")


def test_another_format(spark, scratch):
    """Eight fields, of which one is not read, and codes of three symbols; made up for the test."""
    log_format = LogFormat(("event_date", "host", "event_time", "used_text", "returned_text", "flag_text", "action_code", "user_id"), 3, "xyzXY.", "x.")
    lines = [
        "2026-03-01,h,08:00:00,5,2,True,xx.,7", "2026-03-01,h,08:30:00,5,2,False,XYz,8", "2026-03-02,,08:00:00,5,9,True,x.x,7 ",
        "2026-03-02,h,25:00:00,5,2,True,x01,7", ",h,08:00:00,-5,2,True,xyz,7", "2026-03-01,h,08:00:00,5,2,True,xx.", "2026-03-01,h,08:00:00,5,2,True,xx.,\t", "",
    ]
    log = spark.createDataFrame([("1_f", i, x) for i, x in enumerate(lines)], "stored_name string, line_no bigint, line string")
    report = compare(spark, log_records(log), log_records(log, LF), f"{scratch}/out", log_format)
    assert ("sequence_filter", "OUTPUT", "RECORDS", 2) in report and ("daily_unique_visitors", "OUTPUT", "RECORDS", 2) in report
    with pytest.raises(ValueError, match="once"):
        LogFormat(fields=("user_id",))


def test_nothing_to_read(spark, scratch):
    log = spark.createDataFrame([], "stored_name string, line_no bigint, line string")
    report = compare(spark, log_records(log), log_records(log, LF), f"{scratch}/out")
    assert {r[3] for r in report} == {0}
    assert sorted(x for x in os.listdir(f"{scratch}/out") if x[0] not in "._") == sorted(f"job={job}" for job in quality.JOBS)


def test_the_log_is_scanned_once_for_each_line_end_rule(spark, data_dir):
    log = read_action_log(spark, f"{data_dir}/sf0.001")
    plan = log_run.summary_cells(log_records(log), log_run.RESULTS)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and "EvalPython" not in plan


def test_both_totals_share_their_sums(spark, data_dir):
    """Each user of a date has room for all sums in a task's memory, so there is one for used and one for returned amounts."""
    log = read_action_log(spark, f"{data_dir}/sf0.001")
    plan = log_run.summary_cells(log_records(log), log_run.RESULTS)._jdf.queryExecution().executedPlan().toString()
    first = [x for x in plan.splitlines() if "Aggregate(" in x][-1]
    assert first.count("as decimal(38,0)") == 2


def test_amounts_that_only_one_total_accepts(spark, scratch):
    """Flags and amounts in any combination, null lines, copies and empty dates; made up for the test."""
    lines = [None, "", ",,,,,,"] + [
        f"{user},{date},{time},01lm,{used},{flag},{returned}"
        for user in ("1", "") for date in ("2026-03-01", "") for time in ("08:00:00", "8") for used in (5, -5, 2**63 - 1, "x") for flag in ("True", "no") for returned in (2, -2, "x", " ")
    ]
    log = spark.createDataFrame([(None if i % 5 == 1 else "f", i, x) for i, x in enumerate(lines + lines[:40])], "stored_name string, line_no bigint, line string")
    compare(spark, log_records(log), log_records(log, LF), f"{scratch}/out")


def test_no_step_is_interpreted(spark, data_dir):
    """Spark doesn't compile steps that call a function for each element of an array."""
    log = read_action_log(spark, f"{data_dir}/sf0.001")
    plan = log_run.summary_cells(log_records(log), log_run.RESULTS)._jdf.queryExecution().executedPlan().toString()
    assert "lambda" not in plan


def test_every_step_is_short_enough_for_the_jvm_to_compile(spark, data_dir, capsys):
    log = read_action_log(spark, f"{data_dir}/sf0.001")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # an adaptive plan shows its code only after it ran
    try:
        log_run.summary_cells(log_records(log), log_run.RESULTS).explain(mode="codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000


def test_command_line(spark, scratch, capsys):
    os.makedirs(f"{scratch}/in")
    with open(f"{scratch}/in/a.log", "wb") as f:
        f.write(b"012345,2024-03-01,09:15:00,01lm,1000,True,400\r\n\r\nbad\r\n")
    assert main(["all", f"{scratch}/in", f"{scratch}/all"]) == 0
    assert "report\tskipped_records\t2" in capsys.readouterr().out
    assert spark.read.text(f"{scratch}/all/job=hourly_resource_totals").first().value == "2024-03-01\t09\t1000\t400"
    counters = run_on_text(spark, "resource_cleaning", f"{scratch}/in", f"{scratch}/kept")
    assert counters.where("counter_group = 'OUTPUT'").first().value == 1
    assert [r.value for r in spark.read.option("lineSep", "\n").text(f"{scratch}/kept").collect()] == ["012345,2024-03-01,09:15:00,01lm,1000,True,400\r"]
    assert main(["unknown", "a", "b"]) == 1


def test_quality_by_host(spark, data_dir):
    log, uploads = (spark.read.parquet(f"{data_dir}/odd/{name}.parquet") for name in ("action_log", "uploads"))
    rows = quality.host_quality_report(log_records(log), uploads).collect()
    counters = {r.counter.lower(): r.value for r in quality.quality_counters(log_records(log), "hourly_resource_totals").collect()}
    assert {name: sum(r[name] for r in rows) for name in counters} == counters
    assert sum(r.stored_files for r in rows) == log.select("stored_name").distinct().count()
