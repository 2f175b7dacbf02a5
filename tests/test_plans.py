"""Plan shape: one comma split per record, no Python evaluation, narrow filters."""

import golden
from actionlog.operators import aggregates as A
from actionlog.operators import filters, quality
from actionlog.plans import jobs
from actionlog.sources.records import log_records


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation(spark):
    recs = log_records(golden.golden_log(spark))
    for df in (A.hourly_resource_totals(recs), A.daily_unique_visitors(recs), A.action_symbol_counts(recs),
               quality.quality_counters(recs, "hourly_resource_totals")):
        text = plan(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_filters_do_not_shuffle(spark):
    lf = log_records(golden.golden_log(spark), "lf")
    for df in (filters.sequence_filter(lf), filters.resource_cleaning(lf)):
        assert "Exchange" not in plan(df)


def test_registered_filters_do_not_shuffle(spark, data_dir):
    for job in (jobs.sequence_filter, jobs.resource_cleaning):
        assert "Exchange" not in plan(job(spark, f"{data_dir}/sf0.001"))


def test_aggregation_is_partial_before_the_shuffle(spark):
    recs = log_records(golden.golden_log(spark))
    text = plan(A.hourly_resource_totals(recs))
    assert text.count("HashAggregate") >= 2


def test_visitor_histories_read_the_log_once(spark, data_dir):
    for job in (jobs.daily_new_visitors, jobs.cumulative_unique_visitors, jobs.visitor_retention_cohorts):
        assert plan(job(spark, f"{data_dir}/sf0.001")).count("FileScan") == 1
    assert plan(jobs.daily_quality_trend(spark, f"{data_dir}/sf0.001")).count("FileScan") == 2
