"""Command-line entry points: ``python -m actionlog <job> <input> <output>``.

Each log job reads text files (a file, folder or glob), writes its result to
``output`` (which must not exist) and prints its counters and report, the way
an analyst runs it from a shell:

==========================  ==========================================  =====
job                         output lines                                files
==========================  ==========================================  =====
action_symbol_counts        symbol TAB n                                1
daily_action_symbol_counts  date TAB symbol TAB n                       1
sequence_filter             the kept raw lines (LF-ended input)         any
daily_sequence_counts       date TAB n                                  1
daily_unique_visitors       date TAB unique_visitors                    3
daily_resource_totals       date TAB total_used TAB total_returned      1
hourly_resource_totals      date TAB hour TAB used TAB returned         6
resource_cleaning           the kept raw lines (LF-ended input)         any
all                         each of these in its folder job=<name>
==========================  ==========================================  =====

A job reads its input once; ``all`` reads it twice, once for each line-end rule.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from actionlog.functions.log_format import STANDARD, LogFormat
from actionlog.plans.log_run import FILTERS, job_report, run_jobs
from actionlog.operators.quality import JOBS
from actionlog.sources.records import read_log_text


def run_on_text(spark: SparkSession, job: str, input_path: str, output_path: str, log_format: LogFormat = STANDARD) -> DataFrame:
    """Runs ``job``, or all jobs, from text files to ``output_path`` and returns the counters (see ``run_jobs``)."""
    jobs = list(JOBS) if job == "all" else [job]
    records = read_log_text(spark, input_path) if set(jobs) - set(FILTERS) else None
    lf_records = read_log_text(spark, input_path, "\n") if set(jobs) & set(FILTERS) else None
    return run_jobs(records, lf_records, output_path, jobs, log_format)


def main(argv: list[str] | None = None) -> int:
    args = list(sys.argv[1:] if argv is None else argv)
    if len(args) != 3 or args[0] not in (*JOBS, "all"):
        print(f"usage: python -m actionlog <{'|'.join([*JOBS, 'all'])}> <input> <output>", file=sys.stderr)
        return 1
    spark = SparkSession.builder.appName(f"actionlog-{args[0]}").getOrCreate()
    counters: dict[str, dict] = {}
    for job, group, counter, value in run_on_text(spark, *args).collect():
        counters.setdefault(job, {})[group, counter] = value
    for job, own in counters.items():
        print(f"{job}:")
        for (group, counter), value in own.items():
            print(f"  {group}\t{counter}\t{value}")
        for name, value in job_report(job, own).items():
            print(f"  report\t{name}\t{value}")
    return 0
