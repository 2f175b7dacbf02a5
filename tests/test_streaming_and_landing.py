"""Streams restarted over arriving files end equal to the batch jobs; merges are idempotent."""

import os
import re

from actionlog.operators import aggregates as A
from actionlog.operators import filters
from actionlog.plans import profiles
from actionlog.sources import landing
from actionlog.sources.records import log_records, read_action_log
from actionlog.streaming import jobs as S


def split_log(spark, data_dir, folder):
    """The small log split into two Parquet files by stored name, landed one after the other."""
    log = spark.read.parquet(f"{data_dir}/odd/action_log.parquet")
    names = sorted(r.stored_name for r in log.select("stored_name").distinct().collect())
    first, second = names[: len(names) // 2], names[len(names) // 2:]
    return log, [log.where(log.stored_name.isin(part)) for part in (first, second)], folder


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_streams_restart_and_equal_batch(spark, data_dir, scratch):
    log, parts, _ = split_log(spark, data_dir, scratch)
    src = os.path.join(scratch, "src")
    outs = {k: (os.path.join(scratch, k), os.path.join(scratch, k + "-ckpt"))
            for k in ("hourly", "visitors", "filter", "quality", "ingest")}
    for i, part in enumerate(parts):
        part.write.parquet(os.path.join(src, f"batch={i}"))
        S.hourly_totals_stream(spark, src + "/*", *outs["hourly"]).awaitTermination()
        S.daily_visitors_stream(spark, src + "/*", *outs["visitors"]).awaitTermination()
        S.sequence_filter_stream(spark, src + "/*", *outs["filter"]).awaitTermination()
        S.hourly_quality_stream(spark, src + "/*", *outs["quality"]).awaitTermination()
        S.log_ingest_stream(spark, src + "/*", *outs["ingest"]).awaitTermination()
    recs = log_records(log)
    assert rows(S.latest_values(spark, outs["hourly"][0], ["event_date", "event_hour"], S.HOURLY_SCHEMA)) == rows(
        A.hourly_resource_totals(recs))
    assert rows(S.latest_values(spark, outs["visitors"][0], ["event_date"], S.VISITOR_SCHEMA)) == rows(A.daily_unique_visitors(recs))
    assert rows(S.read_kept_lines(spark, outs["filter"][0])) == rows(filters.sequence_filter(log_records(log, "lf")))
    counters = dict(rows(S.hourly_quality_counters(spark, outs["quality"][0])))
    assert counters["RECORDS"] == recs.count()
    landed = spark.read.parquet(outs["ingest"][0]).select("stored_name", "line_no", "line")
    assert rows(landed) == rows(log.groupBy("stored_name", "line_no").agg({"line": "first"}))


def test_landing_merge_is_idempotent(spark, data_dir, scratch):
    log = spark.read.parquet(f"{data_dir}/odd/action_log.parquet")
    path = os.path.join(scratch, "landing")
    first = rows(landing.merge_into_landing(spark, log, path).select("stored_name", "line_no", "line"))
    second = rows(landing.merge_into_landing(spark, log, path).select("stored_name", "line_no", "line"))
    assert first == second
    assert len(first) == log.select("stored_name", "line_no").distinct().count()


def test_land_batch_rerun_replaces(spark, data_dir, scratch):
    log = spark.read.parquet(f"{data_dir}/odd/action_log.parquet")
    path = os.path.join(scratch, "landing")
    landing.land_batch(spark, log, path)
    landing.land_batch(spark, log, path)
    assert spark.read.parquet(path).count() == log.select("stored_name", "line_no").distinct().count()


def test_files_of_one_second_land_side_by_side(spark, scratch):
    path = os.path.join(scratch, "landing")
    a = [("1772440000_a.log", 1, "x"), ("1772440000_a.log", 2, "y")]
    b = [("1772440000_b.log", 1, "z")]
    for part in (a, b, a[:1]):
        table = landing.land_batch(spark, spark.createDataFrame(part, LOG), path)
    assert [r[:3] for r in rows(table)] == a[:1] + b


def test_profiles_merge_in_any_order(spark, data_dir, scratch):
    log, (a, b), _ = split_log(spark, data_dir, scratch)
    one, two = os.path.join(scratch, "p1"), os.path.join(scratch, "p2")
    for batch in (a, b, a):
        profiles.merge_visitor_batch(spark, batch, one)
    for batch in (b, a, b):
        profiles.merge_visitor_batch(spark, batch, two)
    whole = os.path.join(scratch, "p3")
    profiles.merge_visitor_batch(spark, log, whole)
    p1, p2, p3 = (rows(profiles.visitor_profiles(spark, s)) for s in (one, two, whole))
    assert p1 == p2 == p3


LOG = "stored_name string, line_no bigint, line string"


def test_names_without_an_epoch_land_once(spark, scratch):
    path = os.path.join(scratch, "landing")
    a, b = (spark.createDataFrame([(name, 1, "x")], LOG) for name in ("a.log", "b.log"))
    for part in (a, b, a):
        landing.merge_into_landing(spark, part, path)
    landing.append_new_lines(spark, a, path)
    assert [r[0] for r in rows(landing.read_landing(spark, path))] == ["a.log", "b.log"]


def test_merge_reads_and_writes_only_what_it_needs(spark, scratch):
    path = os.path.join(scratch, "landing")
    log = spark.createDataFrame([(f"{epoch}_f", n, "x" * 20) for epoch in (100, 200, 300) for n in range(500)], LOG)
    landing.land_batch(spark, log.repartition(8), path)
    for folder in os.listdir(path):
        if folder.startswith("batch_epoch="):
            assert len([x for x in os.listdir(os.path.join(path, folder)) if x.endswith(".parquet")]) == 1
    incoming = landing.landing_rows(log.where("stored_name = '200_f'"))
    touched = landing.touched_partitions(landing.read_landing(spark, path), incoming)
    assert "batch_epoch#" in (plan := touched._jdf.queryExecution().toString()) and ">= 200" in plan[plan.index("PartitionFilters"):]
    assert touched.count() == 500


def test_an_empty_log_lands_and_streams(spark, scratch):
    log = spark.createDataFrame([], LOG)
    assert landing.merge_into_landing(spark, log, os.path.join(scratch, "landing")).count() == 0
    src = os.path.join(scratch, "src")
    log.write.parquet(src)
    out = os.path.join(scratch, "quality")
    S.hourly_quality_stream(spark, src, out, out + "-ckpt").awaitTermination()
    counters = rows(S.hourly_quality_counters(spark, out))
    assert len(counters) == 8 and all(value == 0 for _, value in counters)


def test_a_record_from_the_future_keeps_windows_open(spark, scratch):
    """The record of 2099 is made up for the test."""
    src, out = os.path.join(scratch, "src"), os.path.join(scratch, "windows")
    name = "1772440000_f"  # uploaded on 2026-03-02
    lines = [("2099-01-01", 1), ("2026-03-02", 2)], [("2026-03-02", 3)], [("2026-03-03", 4)]
    for i, part in enumerate(lines):
        records = [(name, n, f"012345,{day},08:00:0{n},01lm,5,False,0") for day, n in part]
        spark.createDataFrame(records, LOG).write.parquet(f"{src}/batch={i}")
        S.event_time_usage_stream(spark, src + "/*", out, out + "-ckpt").awaitTermination()
    assert [r[2:] for r in rows(spark.read.schema(S.USAGE_SCHEMA).parquet(out))] == [(2, 10)]


def test_profiles_remember_files_and_need_real_times(spark, scratch):
    store = os.path.join(scratch, "profiles")
    log = spark.createDataFrame([("1_a", 1, "012345,2026-03-02,10:75:00,01lm,5,False,0"), ("1_b", 1, "012345,2026-03-02,10:15:00,01lm,5,False,0")], LOG)
    for part in (log.where("stored_name = '1_a'"), log, log):
        profiles.merge_visitor_batch(spark, part, store)
    assert [(r.user_id, r.first_seen == r.last_seen, r.records, r.active_days) for r in profiles.visitor_profiles(spark, store).collect()] == [("012345", True, 1, 1)]
    assert rows(spark.read.parquet(f"{store}/files-2")) == [("1_a",), ("1_b",)]
    assert spark.read.parquet(f"{store}/profiles-3").count() == 0


def test_profiles_of_many_small_merges(spark, scratch):
    """Amounts that overflow a 64-bit sum on the way don't stay lost; each merge is read back."""
    store, high = os.path.join(scratch, "profiles"), 2**63 - 1
    for i in range(1, 8):
        line = f"{'ab'[i % 2]},2026-03-0{i},10:00:00,01lm,{high if i < 4 else i},False,0"
        profiles.merge_visitor_batch(spark, spark.createDataFrame([(f"{i}_f", 1, line)], LOG), store)
        got = {r.user_id: (r.first_seen.day, r.last_seen.day, r.records, r.active_days, r.total_used) for r in profiles.visitor_profiles(spark, store).collect()}
        for user, days in (("a", range(2, i + 1, 2)), ("b", range(1, i + 1, 2))):
            used = sum(high if d < 4 else d for d in days)
            assert got.get(user) == ((days[0], days[-1], len(days), len(days), used if used <= high else None) if days else None)


def test_a_run_takes_over_those_before_it():
    assert [profiles.runs_until(n) for n in (0, 1, 6, 7, 8)] == [[], [1], [6, 4], [7, 6, 4], [8]]


def without_user(line, user):
    """The line without the user's records, None if none is left."""
    records = re.findall("[^\r]*\r|[^\r]+", line)
    kept = [r for r in records if r.split(",")[0].removeprefix("\ufeff").strip("".join(map(chr, range(33)))) != user]
    return None if records and not kept else "".join(kept)


def test_erased_users_leave_no_record(spark, data_dir, scratch):
    """The first lines are made up for the test; the rest is the small log with its scripted user."""
    lines = ["530617,a", "\ufeff530617", " 530617\t,x\rb\r\r530617,\r", "5306170,530617", "\r", "", "x\r530617\r"]
    log = spark.createDataFrame([(f"{7 + i // 2}_made_up", i, x) for i, x in enumerate(lines)] + [("9999_only", 1, "530617,"), ("nameless", 1, "530617,")], LOG)
    log = log.union(spark.read.parquet(f"{data_dir}/odd/action_log.parquet"))
    path = os.path.join(scratch, "landing")
    before = rows(landing.merge_into_landing(spark, log, path).select("stored_name", "line_no", "line"))
    got = rows(landing.erase_users(spark, path, ["530617"]).select("stored_name", "line_no", "line"))
    assert got == [(name, n, left) for name, n, line in before if (left := without_user(line, "530617")) is not None]
    files = {os.path.join(top, f) for top, _, names in os.walk(path) for f in names}
    landing.erase_users(spark, path, ["530617"])
    assert files == {os.path.join(top, f) for top, _, names in os.walk(path) for f in names}
    assert rows(landing.merge_into_landing(spark, log, path).select("stored_name", "line_no", "line")) == before


def test_erasing_keeps_no_second_copy_of_the_table(spark, data_dir, scratch, monkeypatch):
    """Only the partitions to rewrite are noted, and landing and erasing take one shuffle of the lines in all."""
    log = read_action_log(spark, f"{data_dir}/sf0.001")
    path, kept = os.path.join(scratch, "landing"), []
    assert landing.landing_rows(log)._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    lines = landing.merge_into_landing(spark, log, path).count()
    monkeypatch.setattr(landing, "checkpointed", lambda df: kept.append(df.count()) or df.localCheckpoint())
    assert landing.erase_users(spark, path, ["530617"]).count() < lines
    assert kept and sum(kept) <= log.select("stored_name").distinct().count()
