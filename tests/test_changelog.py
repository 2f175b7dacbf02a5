"""Changelogs stay cheap to read, and the reconciliation of two streams holds in any order."""

from actionlog.streaming import changelog
from actionlog.streaming import reconciliation as R

SCHEMA = "key string, value bigint"


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_reading_stays_cheap_over_many_batches(spark, scratch):
    write = changelog.changelog_writer(scratch, SCHEMA, changelog.latest(["key"]), chapter=5)
    want, files = {}, []
    for i in range(31):
        batch = [("all", i), (f"k{i % 7}", i), (f"once{i}", i)]
        want |= dict(batch)
        for _ in range(2 if i % 10 == 5 else 1):  # some batches are replayed
            write(spark.createDataFrame(batch, SCHEMA).coalesce(1), i)
        log = changelog.read_changes(spark, scratch, SCHEMA)
        files.append(len({f.split("/batch_id=")[1].split("/")[0] for f in log.inputFiles() if "batch_id=" in f}))
        if i % 10 == 0:
            assert dict(rows(changelog.latest(["key"])(log))) == want
    assert max(files) == 5


def test_a_snapshot_cut_short_is_made_again(spark, scratch):
    write = changelog.changelog_writer(scratch, SCHEMA, changelog.latest(["key"]), chapter=1)
    write(spark.createDataFrame([("a", 1)], SCHEMA), 0)
    spark.createDataFrame([], SCHEMA).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{scratch}/snapshot-1")
    assert rows(changelog.read_changes(spark, scratch, SCHEMA)) == [("a", 1, 0)]
    write(spark.createDataFrame([("b", 2)], SCHEMA), 1)
    assert rows(changelog.read_changes(spark, scratch, SCHEMA)) == [("a", 1, -1), ("b", 2, 1)]


def test_uploads_and_files_in_any_order(spark, scratch):
    """Both sides arrive in pieces; the streams stop and start again in between. Names are made up for the test."""
    upload = lambda i, name, status=200: (i, None, "h", "s", name, status, 1)
    uploads = [[upload(5, "1_a"), upload(6, "1_lost"), upload(7, None), upload(8, "1_failed", 500)], [upload(3, "1_a"), upload(9, "1_late")]]
    landed = [[("1_a", 1, "x"), ("1_a", 2, "x"), ("1_late", 70_000, "x")], [("1_a", 2, "x"), ("1_a", 40_000, "y"), ("1_only", 1, "")]]
    states = []
    for i in range(2):
        spark.createDataFrame(uploads[i], R.UPLOAD_SCHEMA).write.parquet(f"{scratch}/uploads/batch={i}")
        R.uploads_seen_stream(spark, f"{scratch}/uploads/*", f"{scratch}/u", f"{scratch}/u-ckpt").awaitTermination()
        states.append(rows(R.upload_reconciliation(spark, f"{scratch}/u", f"{scratch}/l")))
        spark.createDataFrame(landed[i], "stored_name string, line_no bigint, line string").write.parquet(f"{scratch}/landed/batch={i}")
        R.files_seen_stream(spark, f"{scratch}/landed/*", f"{scratch}/l", f"{scratch}/l-ckpt").awaitTermination()
        states.append(rows(R.upload_reconciliation(spark, f"{scratch}/u", f"{scratch}/l").fillna(-1)))
    assert states[0] == [("1_a", "missing_log", 5, 0), ("1_lost", "missing_log", 6, 0)]
    assert states[1] == [("1_a", "matched", 5, 2), ("1_late", "missing_upload", -1, 1), ("1_lost", "missing_log", 6, 0)]
    assert states[3] == [("1_a", "matched", 3, 3), ("1_late", "matched", 9, 1), ("1_lost", "missing_log", 6, 0), ("1_only", "missing_upload", -1, 1)]
