"""The maintained summary equals the jobs it stands for, whatever the order of merges."""

import os

from pyspark.sql import functions as F

from actionlog.operators import aggregates as A
from actionlog.operators.files import distinct_lines
from actionlog.plans import daily_summary as D
from actionlog.sources.records import log_records

LOG = "stored_name string, line_no bigint, line string"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def files_under(folder):
    return {os.path.join(top, f) for top, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


def test_any_order_of_merges(spark, data_dir, scratch):
    log = spark.read.parquet(f"{data_dir}/odd/action_log.parquet")
    half = F.xxhash64("stored_name") % 2 == 0
    for batch in (log.where(half), log.where(~half), log.where(half), log):
        D.merge_files(spark, batch, f"{scratch}/a")
    D.merge_files(spark, log, f"{scratch}/b")
    got = rows(D.daily_summary(spark, f"{scratch}/a"))
    assert got == rows(D.daily_summary(spark, f"{scratch}/b"))
    once = log_records(distinct_lines(log).select("stored_name", "line_no", "line"))
    want = {}
    for at, job in ((0, A.daily_unique_visitors), (1, A.daily_resource_totals), (3, A.daily_sequence_counts)):
        for date, *values in job(once).collect():
            row = want.setdefault(date, [0, 0, 0, 0])
            row[at : at + len(values)] = values
    assert got == sorted(((date, *row) for date, row in want.items()), key=str)


def test_only_touched_days_are_rewritten(spark, scratch):
    record = "{},{},08:00:00,01lm,5,True,2"
    one = spark.createDataFrame([("1_a", 1, record.format(1, "2026-03-01")), ("1_a", 2, record.format(2, "2026-03-02")), ("1_a", 3, record.format(3, "soon" * 200))], LOG)
    two = spark.createDataFrame([("1_b", 1, record.format(1, "2026-03-02")), ("1_b", 2, record.format(4, "2026-03-02")), ("1_b", 3, "junk")], LOG)
    D.merge_files(spark, one, scratch)
    before = files_under(scratch)
    D.merge_files(spark, two, scratch)
    after = files_under(scratch)
    assert {p.split("day=")[1].split("/")[0] for p in before - after} == {"2026-03-02"}
    assert rows(D.daily_summary(spark, scratch)) == [("2026-03-01", 1, 5, 2, 1), ("2026-03-02", 3, 15, 6, 3), ("soon" * 200, 1, 5, 2, 1)]
    D.merge_files(spark, one.union(two), scratch)
    assert files_under(scratch) == after


def test_a_merge_that_failed_halfway_is_run_again(spark, scratch):
    """The list of merged files is lost, as if the merge had stopped before it was written."""
    log = spark.createDataFrame([("1_a", 1, "1,2026-03-01,08:00:00,01lm,5,True,2")], LOG)
    D.merge_files(spark, log, f"{scratch}/s")
    os.rename(f"{scratch}/s/files", f"{scratch}/lost")
    D.merge_files(spark, log, f"{scratch}/s")
    assert rows(D.daily_summary(spark, f"{scratch}/s")) == [("2026-03-01", 1, 5, 2, 1)]


def test_revisions_add_up(spark, data_dir, scratch):
    log = spark.read.parquet(f"{data_dir}/odd/action_log.parquet")
    strange = spark.createDataFrame([("nameless", 1, "1,2026-03-01,x,c,5,TRUE,2"), ("nameless", 1, "1,2026-03-01,x,c,5,TRUE,2")], LOG)
    D.merge_files(spark, strange, scratch, count_repeats=True)
    D.merge_files(spark, log, scratch, count_repeats=True)
    got = D.total_revisions(spark, scratch).collect()
    last, added = {}, {}
    for r in sorted(got, key=lambda r: (r.event_date, str(r.as_of or ""))):
        used, returned = added.get(r.event_date, (0, 0))
        added[r.event_date] = used + r.added_used, returned + r.added_returned
        assert (r.total_used, r.total_returned) == added[r.event_date]
        last[r.event_date] = r.event_date, r.total_used, r.total_returned
    assert sorted(last.values()) == rows(A.daily_resource_totals(log_records(log.union(strange))))
    first = [r for r in got if r.as_of is None]
    assert [(r.event_date, r.added_used) for r in first] == [("2026-03-01", 10)]
    assert len(got) > len(last)


def test_an_empty_store(spark, scratch):
    D.merge_files(spark, spark.createDataFrame([], LOG), scratch)
    assert D.daily_summary(spark, scratch).count() == D.total_revisions(spark, scratch).count() == 0
