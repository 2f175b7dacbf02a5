"""Approximate queries against brute-force answers within their stated bounds."""

import math
from collections import Counter, defaultdict

import pytest

from actionlog.operators import aggregates as A
from actionlog.operators import resources, visitors
from actionlog.operators.aggregates import hourly_accepted
from actionlog.sources.records import log_records, read_action_log


@pytest.fixture(scope="module")
def recs(spark, data_dir):
    return log_records(read_action_log(spark, f"{data_dir}/odd"))


def test_approx_visitors_within_five_percent(recs):
    exact = dict(A.daily_unique_visitors(recs).collect())
    approx = dict(visitors.approx_daily_unique_visitors(recs).collect())
    assert set(approx) == set(exact)
    for day, n in exact.items():
        assert abs(approx[day] - n) <= 0.05 * n


def test_quantiles_within_rank_bound(recs):
    used = defaultdict(list)
    for r in hourly_accepted(recs, ("event_date", "used")).collect():
        used[r.event_date].append(r.used)
    for row in resources.approx_daily_used_quantiles(recs).collect():
        values = sorted(used[row.event_date])
        n = len(values)
        assert row.records == n
        for p, got in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(p * n)
            positions = [i + 1 for i, v in enumerate(values) if v == got]
            assert any(abs(pos - target) <= 0.01 * n for pos in positions), (row.event_date, p)


def test_frequent_users(recs):
    per_day = defaultdict(Counter)
    for r in visitors.visitor_records(recs).collect():
        per_day[r.event_date][r.user_id] += 1
    got = {(r.event_date, r.user_id): r.approx_share for r in visitors.approx_frequent_users(recs).collect()}
    for day, users in per_day.items():
        total = sum(users.values())
        for user, n in users.items():
            share = n / total
            if share >= 0.01:
                assert abs(got[(day, user)] - share) <= 0.1 * share
            if share < 0.009:
                assert (day, user) not in got
