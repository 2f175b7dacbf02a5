"""Transitions and histories against plain Python, with pieces of any size."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest

from actionlog.operators import sessions
from actionlog.sources import sinks
from actionlog.sources.records import log_records

LOG = "stored_name string, line_no bigint, line string"


@pytest.fixture(scope="module")
def events():
    """(user, time, code) of a few users, some in the same second, with valid and other codes; made up for the test."""
    rng = random.Random(3)
    at, out = datetime(2026, 3, 1, 22), []
    for _ in range(900):
        at += timedelta(seconds=rng.choice([0, 1, 20, 300, 1799, 1800, 1801, 4000]))
        out.append((rng.choice("1112"), at, rng.choice(["0101", "01lm", "01LM", "1", "qqqq"])))
    return out


def line(user, at, code, used=5):
    return f"{user},{at:%Y-%m-%d},{at:%H:%M:%S},{code},{used},True,2"


@pytest.fixture(scope="module")
def recs(spark, events):
    lines = [line(*e) for e in events] + ["", "1,2026-03-01,8:00:00,0101,5,True,2", ",2026-03-01,08:00:00,0101,5,True,2"]
    random.Random(4).shuffle(lines)
    return log_records(spark.createDataFrame([(f"{i % 3}_f", i, x + " " * (i % 2)) for i, x in enumerate(lines + lines[:50])], LOG))


def by_user(events):
    out = defaultdict(list)
    for user, at, code in sorted(set(events), key=lambda e: (e[1], line(*e).encode())):
        out[user].append((at, code))
    return out


@pytest.mark.parametrize("piece_seconds", [1, 700, 10**8])
def test_sessions(recs, events, piece_seconds):
    want = []
    for user, history in by_user(events).items():
        for i, (at, _) in enumerate(history):
            if not i or at - history[i - 1][0] > timedelta(minutes=30):
                want.append([user, at, at, 0])
            want[-1][2:] = at, want[-1][3] + 1
    got = [tuple(r) for r in sessions.user_sessions(recs, piece_seconds=piece_seconds).collect()]
    assert sorted(got) == sorted((*session, 5 * session[3], 2 * session[3]) for session in want)


def test_sessions_of_odd_rows(spark):
    """Null lines and empty ones, copies, padded fields, wide digits and sums beyond 64 bits; made up for the test."""
    lines = [
        None, "", ",,,,,,", "1,2026-03-01,08:00:00,0101,5,True,2", "1,2026-03-01,08:00:00,0101,5,True,2", "1,2026-03-01,08:00:00,0101,5,True,2 ",
        "1, 2026-03-01 ,08:30:00,,\t+7 ,, \uff13\uff14 ,,", "1,2026-03-01,08:30:00,0101,7,True,034", "1,2026-03-01,09:00:01,0101,1,True,1", "1,2026-03-01,09:00:02,0101,-1,True,1",
        f"2,2026-03-01,23:59:59,0101,{2**63 - 1},True,1", "2,2026-03-02,00:00:00,0101,1,True,1", " ,2026-03-01,08:10:00,qqqq,5,True,2", "1,,08:10:00,qqqq,5,True,2",
    ]
    odd = log_records(spark.createDataFrame([(None if i % 2 else "f", i if i % 3 else None, x) for i, x in enumerate(lines)], LOG))
    day = lambda *t: datetime(2026, 3, *t)
    assert sorted(tuple(r) for r in sessions.user_sessions(odd).collect()) == [
        ("1", day(1, 8), day(1, 8, 30), 3, 19, 70), ("1", day(1, 9, 0, 1), day(1, 9, 0, 1), 1, 1, 1), ("2", day(1, 23, 59, 59), day(2), 2, None, 2),
    ]
    assert sessions.user_sessions(odd.limit(0)).count() == 0


def test_sessions_shuffle_records_once(recs):
    found = sessions.user_sessions(recs)
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("Exchange hashpartitioning") == 2


@pytest.mark.parametrize("piece_seconds", [1, 700, 10_000, 10**8])
def test_transitions(recs, events, piece_seconds):
    n, users = Counter(), defaultdict(set)
    for user, history in by_user(events).items():
        before, last = None, None
        for at, code in history:
            if last and at - last > timedelta(minutes=30):
                before = None
            last = at
            if code in ("0101", "01lm", "qqqq"):
                if before:
                    n[before, code] += 1
                    users[before, code].add(user)
                before = code
    got = {(r.from_code, r.to_code): (r.n, r.users) for r in sessions.action_transitions(recs, piece_seconds=piece_seconds).collect()}
    assert got == {pair: (n[pair], len(users[pair])) for pair in n}


def test_transitions_move_records_once(recs):
    transitions = sessions.action_transitions(recs)
    transitions.collect()
    plan = transitions._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("REPARTITION_BY_COL") == 1 and "ReusedExchange" not in plan and "Union" not in plan


def test_transitions_of_odd_rows(spark):
    """Null lines and empty ones, copies, padded fields and codes of other lengths; made up for the test."""
    lines = [
        None, "", ",,,,,,", "1,2026-03-01,08:00:00,0101,5,True,2", "1,2026-03-01,08:00:00,0101,5,True,2", "1,2026-03-01,08:00:00,0101,5,True,2 ",
        "1, 2026-03-01 ,08:00:01,\t01lm ,5,True,2", "1,2026-03-01,08:00:02,,5,True,2", "1,2026-03-01,08:00:03, ,5,True,2", "1,2026-03-01,08:09:59,01\U0001d7ce,5,True,2",
        "1,2026-03-01,08:10:00,qqqq,5,True,2,,", " ,2026-03-01,08:10:00,qqqq,5,True,2", "1,,08:10:00,qqqq,5,True,2", "2,2026-03-01,08:10:00,qqqq,5,True,2",
    ]
    odd = log_records(spark.createDataFrame([(None if i % 2 else "f", i if i % 3 else None, x) for i, x in enumerate(lines)], LOG))
    assert sorted(tuple(r) for r in sessions.action_transitions(odd).collect()) == [("0101", "01lm", 1, 1), ("01lm", "qqqq", 1, 1)]
    assert sessions.action_transitions(odd.limit(0)).count() == 0


@pytest.mark.parametrize("piece_seconds", [60, 10**8])
def test_history(recs, events, piece_seconds):
    want = []
    for user, history in by_user(events).items():
        for i, (at, code) in enumerate(history):
            want.append((user, i + 1, at, code, 5, 2, int((at - history[i - 1][0]).total_seconds()) if i else None))
    assert sorted(tuple(r) for r in sessions.user_history(recs, piece_seconds).collect()) == sorted(want)


def test_history_parses_the_log_once(spark, data_dir):
    history = sessions.user_history(log_records(spark.read.parquet(f"{data_dir}/sf0.001/action_log.parquet")))
    history.collect()
    plan = history._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert "ReusedExchange" in plan


def test_published_history_is_read_by_user(spark, recs, scratch):
    table = sinks.publish_user_history(spark, sessions.user_history(recs), "history_test", f"{scratch}/t", buckets=4)
    plan = lambda df: df._jdf.queryExecution().executedPlan().toString()
    spark.conf.set("spark.sql.sources.bucketing.autoBucketedScan.enabled", "false")  # else plans don't tell the buckets read
    try:
        assert "SelectedBucketsCount: 1 out of 4" in plan(spark.sql("SELECT * FROM history_test WHERE user_id = '1'"))
    finally:
        spark.conf.unset("spark.sql.sources.bucketing.autoBucketedScan.enabled")
    assert "Exchange" not in plan(table.groupBy("user_id").count())


def test_transitions_of_the_tables_add_up(spark, data_dir):
    """Transitions are the records with valid codes but the first of each session that has one."""
    records = log_records(spark.read.parquet(f"{data_dir}/sf0.001/action_log.parquet"))
    total = sessions.action_transitions(records).agg({"n": "sum"}).first()[0]
    assert total == sessions.action_transitions(records, piece_seconds=86_400).agg({"n": "sum"}).first()[0]
    kept = sessions.user_sessions(records).agg({"records": "sum"}).first()[0]
    assert sessions.user_history(records).count() == kept > total > 0
