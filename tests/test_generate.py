"""Generated logs: value ranges, reproducibility and a restartable stream."""

import os
import re

from actionlog.operators import aggregates as A
from actionlog.operators import quality
from generate import as_landed_log, generate_logs, stream_logs
from actionlog.sources.records import log_records


def test_invariants(spark):
    rows = generate_logs(spark, 3000, seed=7).collect()
    for r in rows:
        assert re.fullmatch(r"[0-9]{6}", r.user_id) and len(set(r.user_id)) == 6
        assert re.fullmatch(r"[0-9l-q]{4}", r.action_code) and len(set(r.action_code)) == 4
        assert -9999 <= r.used <= 9999999
        if r.is_returned:
            assert 1 <= r.returned <= r.used
        else:
            assert r.returned == 0
        assert r.line.split(",")[5] in ("True", "False")
    assert rows[0].event_date == "2026-03-01" and rows[-1].event_time == "00:02:29"


def test_reproducible_across_partitionings(spark):
    a = sorted(r.line for r in generate_logs(spark, 2000, seed=3, partitions=1).collect())
    b = sorted(r.line for r in generate_logs(spark, 2000, seed=3, partitions=7).collect())
    c = sorted(r.line for r in generate_logs(spark, 2000, seed=4).collect())
    assert a == b and a != c


def test_generated_lines_pass_the_jobs(spark):
    log = as_landed_log(generate_logs(spark, 5000, seed=11), "1772323200_gen.log")
    recs = log_records(log)
    report = quality.hourly_resource_report(recs).first()
    negatives = generate_logs(spark, 5000, seed=11).where("used < 0").count()
    assert report.input_records == 5000 and report.skipped_records == negatives
    assert sum(r.n for r in A.action_symbol_counts(recs).collect()) == 4 * 5000


def test_stream_restarts_without_gap_or_repeat(spark, scratch):
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    for _ in range(3):
        stream_logs(spark, out, ckpt, seed=5, rows_per_second=40, source="rate-micro-batch", once=True).awaitTermination()
    got = sorted(r.value for r in spark.read.text(out).collect())
    want = sorted(r.line for r in generate_logs(spark, len(got), seed=5, rows_per_second=40).collect())
    assert len(got) >= 40 and got == want
