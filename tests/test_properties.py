"""Random logs of awkward lines: Spark jobs equal their DuckDB restatement, and counters add up.

All lines here are made up for the test from a list of awkward fragments.
"""

import os
import tempfile
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from actionlog.operators import aggregates as A
from actionlog.operators import quality
from actionlog.operators.reference_sql import QUERIES
from actionlog.operators.validate import PROFILES, validate
from actionlog.plans import jobs
from actionlog.sources.records import log_records
from compare import duckdb_rows, same_rows

FRAGMENTS = ["", " ", "\t", "012345", "12345", "2024-03-01", "2024/03/01", "09:15:00", "9:00", "+5:zz", "-0:1",
             "24:00", ":", "01lm", "0101", "L0q1", "7o😀", "é123", "1000", "-20", "+8", "1.5", "n/a", "９０",
             "3000000000", "99999999999999999999", "True", "false", "TRUE", "yes", "0", '"1', '0"', " 7 "]

field = st.sampled_from(FRAGMENTS)
record = st.builds(lambda fs, tail: ",".join(fs) + tail,
                   st.lists(field, min_size=0, max_size=9), st.sampled_from(["", ",", ",,", " ", "\r"]))
line = st.builds(lambda rs, end: "\r".join(rs) + end, st.lists(record, min_size=1, max_size=3),
                 st.sampled_from(["", "\r"]))
lines = st.lists(line, min_size=1, max_size=40)


def write_tables(folder, log_lines):
    rows = [("1709251200_f.log" if i % 3 else "1709337600_g.log", i + 1, s) for i, s in enumerate(log_lines)]
    pq.write_table(pa.table({"stored_name": [r[0] for r in rows], "line_no": [r[1] for r in rows],
                             "line": [r[2] for r in rows]}), os.path.join(folder, "action_log.parquet"))
    ts = datetime(2024, 3, 2, tzinfo=timezone.utc)
    pq.write_table(pa.table({"upload_id": [1], "uploaded_at": pa.array([ts], pa.timestamp("us", tz="UTC")),
                             "client_host": ["h"], "source_name": ["f.log"], "stored_name": ["1709251200_f.log"],
                             "status": pa.array([200], pa.int32()), "content_length": [10]}),
                   os.path.join(folder, "uploads.parquet"))
    pq.write_table(pa.table({"seq_id": [1, 2], "sequence": ["01", ""], "note": [None, None],
                             "added_at": pa.array([ts, ts], pa.timestamp("us", tz="UTC"))}),
                   os.path.join(folder, "watch_sequences.parquet"))


CHECKED = ["hourly_resource_totals", "daily_resource_totals", "action_symbol_counters", "cleaning_counters",
           "quarantine_daily", "parse_log", "daily_unique_visitors", "sequence_filter", "flag_mismatch_counts",
           "watched_sequence_daily_counts", "log_records"]


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(lines)
def test_spark_equals_duckdb_on_random_lines(spark, log_lines):
    folder = tempfile.mkdtemp(prefix="actionlog-prop-")
    write_tables(folder, log_lines)
    for name in CHECKED:
        df = getattr(jobs, {"log_records": "log_records_default"}.get(name, name))(spark, folder)
        _, want = duckdb_rows(folder, QUERIES[name])
        ok, msg = same_rows([tuple(r) for r in df.collect()], want)
        assert ok, (name, msg)


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(lines)
def test_counters_add_up_and_results_ignore_partitioning(spark, log_lines):
    rows = [("1_f", i + 1, s) for i, s in enumerate(log_lines)]
    one = spark.createDataFrame(rows, "stored_name string, line_no bigint, line string").coalesce(1)
    many = one.repartition(5)
    for profile in PROFILES:
        v = validate(log_records(one), profile)
        total = v.count()
        assert total == v.where("reject_reason IS NULL").count() + v.where("reject_reason IS NOT NULL").count()
    c = {n: v for g, n, v in quality.quality_counters(log_records(one), "hourly_resource_totals").collect()}
    assert c["RECORDS"] == sum(v for n, v in c.items() if n != "RECORDS")
    a = sorted(map(tuple, A.hourly_resource_totals(log_records(one)).collect()))
    b = sorted(map(tuple, A.hourly_resource_totals(log_records(many)).collect()))
    assert a == b
