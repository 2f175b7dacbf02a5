"""Reading text files under both line-end rules, and the writers."""

import os

import pytest

from actionlog.operators import aggregates as A
from actionlog.sources import sinks
from actionlog.sources.records import log_records, read_log_text, split_at_cr


def write_bytes(folder, name, data: bytes):
    path = os.path.join(folder, name)
    with open(path, "wb") as f:
        f.write(data)
    return path


def test_line_endings(spark, scratch):
    path = write_bytes(scratch, "a.log", b"\xef\xbb\xbfa,1\r\n\r\nb\rc\n")
    default = [r.record for r in read_log_text(spark, path).collect()]
    lf = [r.record for r in read_log_text(spark, path, "\n").collect()]
    assert default == ["a,1", "", "b", "c"]
    assert lf == ["a,1\r", "\r", "b\rc"]


def test_landed_lines_split_at_cr(spark):
    log = spark.createDataFrame(
        [("1_f", 1, "\ufeffx\r"), ("1_f", 2, "\r"), ("1_f", 3, "a\rb\r"), ("1_f", 4, ""), ("1_f", 5, "\ufeffy")],
        "stored_name string, line_no bigint, line string",
    )
    got = sorted((r.line_no, r.piece, r.record) for r in log_records(log).collect())
    assert got == [(1, 1, "x"), (2, 1, ""), (3, 1, "a"), (3, 2, "b"), (4, 1, ""), (5, 1, "\ufeffy")]
    lf = sorted((r.line_no, r.record) for r in log_records(log, "lf").collect())
    assert lf[0] == (1, "x\r") and lf[2] == (3, "a\rb\r")
    again = sorted((r.line_no, r.piece, r.record) for r in split_at_cr(log_records(log, "lf")).collect())
    assert again == got


def test_report_files_sorted_and_keyed(spark, scratch):
    rows = [(f"2024-03-0{d}", f"{h:02d}", d * h, h) for d in range(1, 4) for h in range(24)]
    df = spark.createDataFrame(rows, "event_date string, event_hour string, total_used bigint, total_returned bigint")
    out = os.path.join(scratch, "out")
    sinks.write_report(df, out, ["event_date", "event_hour"], num_files=6)
    parts = [p for p in os.listdir(out) if p.startswith("part-")]
    assert 1 <= len(parts) <= 6
    seen = []
    for p in parts:
        lines = open(os.path.join(out, p), encoding="utf-8").read().splitlines()
        keys = [tuple(line.split("\t")[:2]) for line in lines]
        assert keys == sorted(keys)
        seen += keys
    assert len(seen) == len(set(seen)) == len(rows)
    with pytest.raises(Exception):
        sinks.write_report(df, out, ["event_date", "event_hour"])


def test_daily_totals_on_text_equal_table(spark, scratch):
    src = write_bytes(scratch, "d.log", b"1,2024-03-01,x,c,5,TRUE,2\n2,2024-03-01,x,c,-3,false,n/a\n")
    rows = A.daily_resource_totals(read_log_text(spark, src)).collect()
    assert [tuple(r) for r in rows] == [("2024-03-01", 2, 2)]
