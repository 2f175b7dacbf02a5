"""The 26-record golden log against hand-worked verdicts and results."""

import pytest

import golden
from actionlog.operators import aggregates as A
from actionlog.operators import filters, quality
from actionlog.operators.files import late_records
from actionlog.operators.resources import dedup_hourly_resource_totals
from actionlog.operators.sessions import user_sessions
from actionlog.operators.validate import validate
from actionlog.operators.visitors import user_daily_activity
from actionlog.sources.records import log_records


@pytest.fixture(scope="module")
def recs(spark):
    return log_records(golden.golden_log(spark))


@pytest.fixture(scope="module")
def lf(spark):
    return log_records(golden.golden_log(spark), "lf")


@pytest.mark.parametrize("profile", golden.PROFILE_ORDER)
def test_verdicts(recs, profile):
    got = {r.line_no: r.reject_reason for r in validate(recs, profile).collect()}
    want = {i + 1: golden.expected_verdict(i, profile) for i in range(len(golden.LINES))}
    assert got == want


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_symbol_counts(recs):
    want = dict(zip("0123456789lmnopq", [10, 10, 3, 3, 5, 5, 4, 4, 4, 4, 7, 8, 4, 5, 4, 3]))
    assert dict(rows(A.action_symbol_counts(recs))) == want


def test_daily_symbol_counts_roll_up_to_symbol_counts_minus_undated(recs):
    daily = rows(A.daily_action_symbol_counts(recs))
    assert ("date", "o", 1) in daily
    d1 = {s: n for d, s, n in daily if d == "2024-03-01"}
    assert d1 == {"0": 5, "1": 5, "2": 1, "3": 1, "4": 3, "5": 3, "6": 4, "7": 4, "8": 1, "9": 1,
                  "l": 2, "m": 2, "p": 1, "q": 1}


def test_sequence_counts(recs):
    assert rows(A.daily_sequence_counts(recs)) == [("2024-03-01", 3), ("2024-03-02", 2)]


def test_unique_visitors(recs):
    assert rows(A.daily_unique_visitors(recs)) == [("2024-03-01", 4), ("2024-03-02", 5), ("date", 1)]


def test_daily_resource_totals(recs):
    assert rows(A.daily_resource_totals(recs)) == [
        ("", 70, 7), ("2024-03-01", 2901, 1100), ("2024-03-02", 3000000376, 145)]


def test_hourly_resource_totals(recs):
    assert rows(A.hourly_resource_totals(recs)) == [
        ("2024-03-01", "+5", 8, 1), ("2024-03-01", "09", 2505, 800), ("2024-03-01", "10", 300, 300),
        ("2024-03-01", "11", 80, 0), ("2024-03-02", "00", 100, 150), ("2024-03-02", "01", 20, 0),
        ("2024-03-02", "12", 3000000000, 1), ("2024-03-02", "13", 30, 3), ("2024-03-02", "23", 200, 50)]


def test_sequence_filter(lf):
    kept = [r.line for r in filters.sequence_filter(lf).collect()]
    assert sorted(kept) == sorted(golden.LINES[i - 1] for i in (1, 2, 4, 12, 23, 26))


def test_resource_cleaning(lf):
    kept = [r.line for r in filters.resource_cleaning(lf).collect()]
    want = (1, 2, 3, 4, 9, 12, 13, 14, 15, 16, 18, 22, 23, 25, 26)
    assert sorted(kept) == sorted(golden.LINES[i - 1] for i in want)


def test_filters_are_idempotent(spark, lf):
    from actionlog.sources.records import LF

    once = filters.sequence_filter(lf)
    again_log = once.selectExpr("'f' AS stored_name", "CAST(2 AS BIGINT) AS line_no", "line")
    again = filters.sequence_filter(log_records(again_log, LF))
    assert rows(once) == rows(again)
    cleaned = filters.resource_cleaning(lf)
    again_log = cleaned.selectExpr("'f' AS stored_name", "CAST(2 AS BIGINT) AS line_no", "line")
    assert rows(cleaned) == rows(filters.resource_cleaning(log_records(again_log, LF)))


def test_reports(recs, lf):
    assert rows(quality.symbol_count_report(recs)) == [(26, 19, 5, 2, 2)]
    assert rows(quality.sequence_filter_report(lf)) == [(26, 20, 6)]
    assert rows(quality.sequence_count_report(recs)) == [(26, 19, 5, 14)]
    assert rows(quality.hourly_resource_report(recs)) == [(26, 14, 12)]
    assert rows(quality.cleaning_report(lf)) == [(26, 15, 11, 2, 57.69)]


def test_counters_tally_verdicts(recs, lf):
    c = dict(((g, n), v) for g, n, v in rows(quality.quality_counters(recs, "action_symbol_counts")))
    assert c[("DATA_QUALITY", "INVALID_CHAR_CODE")] == 5
    assert c[("INPUT", "RECORDS")] == 26
    c = dict(((g, n), v) for g, n, v in rows(quality.quality_counters(lf, "sequence_filter")))
    assert c[("DATA_QUALITY", "INVALID_CHAR_CODE")] == 2
    assert c[("STAT", "SEQUENCE_01_FOUND")] == 6
    c = dict(((g, n), v) for g, n, v in rows(quality.quality_counters(recs, "daily_resource_totals")))
    assert c == {("INPUT", "RECORDS"): 26, ("DATA_QUALITY", "INVALID_FIELD_COUNT"): 4, ("STATS", "INVALID_NUMBER"): 3}
    c = dict(((g, n), v) for g, n, v in rows(quality.quality_counters(lf, "resource_cleaning")))
    assert c[("DATA_QUALITY", "OTHER_ERRORS")] == 0 and c[("DATA_QUALITY", "NUMBER_FORMAT_ERROR")] == 5


LARGEST = 2**63 - 1


def test_sums_beyond_64_bits_are_null(spark):
    """Two records of the largest amount there is, made up for the test, and one of the next day."""
    lines = [f"1,2026-03-01,08:0{i}:00,01lm,{LARGEST},True,{LARGEST}" for i in range(2)] + [f"1,2026-03-02,08:00:00,01lm,{LARGEST},True,1"]
    log = spark.createDataFrame([("1_f", i, line) for i, line in enumerate(lines)], "stored_name string, line_no bigint, line string")
    recs = log_records(log)
    for job in (A.daily_resource_totals, A.hourly_resource_totals, user_sessions, user_daily_activity, dedup_hourly_resource_totals):
        got = sorted(((r.total_used, r.total_returned) for r in job(recs).collect()), key=str)
        assert got == [(LARGEST, 1), (None, None)]


def test_an_upload_time_beyond_all_dates(spark):
    log = spark.createDataFrame([("20260301090000000_a.log", 1, "1,2026-03-01,08:00:00,01lm,1,True,1")], "stored_name string, line_no bigint, line string")
    assert [tuple(r) for r in late_records(log_records(log)).collect()] == [("2026-03-01", 1, 0, None)]
