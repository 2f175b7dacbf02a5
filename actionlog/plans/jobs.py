"""Every job as a function of (spark, tables_dir) returning its result.

``tables_dir`` holds the landed log ``action_log.parquet`` (stored_name,
line_no, line), ``uploads.parquet`` and ``watch_sequences.parquet``.  Each
function reads the whole tables and returns a DataFrame without collecting
it; jobs that write (landing, publishing, streams) put their files in a new
folder under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from actionlog.operators import aggregates as agg
from actionlog.operators import file_overlap, files, filters, parsing, quality, resources, sessions, visitors
from actionlog.plans import daily_summary, log_run, profiles, visitor_sketches
from actionlog.session import shared_dir
from actionlog.sources import landing, sinks
from actionlog.sources.records import LF, log_records, read_action_log, read_table
from actionlog.streaming import jobs as streams
from actionlog.streaming import reconciliation


def _records(spark: SparkSession, tables: str) -> DataFrame:
    return log_records(read_action_log(spark, tables))


def _written(rows: DataFrame, name: str, partition_by: str | None = None) -> DataFrame:
    """Writes a result as a table in a new shared folder and returns what was written."""
    return sinks.write_table(rows, shared_dir(rows.sparkSession, name), partition_by)


def _lf_records(spark: SparkSession, tables: str) -> DataFrame:
    return log_records(read_action_log(spark, tables), LF)


# The eight log jobs ------------------------------------------------------------

def action_symbol_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Occurrences of each action symbol over codes of valid length."""
    return agg.action_symbol_counts(_records(spark, tables))


def daily_action_symbol_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Occurrences of each action symbol per event date."""
    return agg.daily_action_symbol_counts(_records(spark, tables))


def sequence_filter(spark: SparkSession, tables: str) -> DataFrame:
    """Raw lines whose fully valid code contains 01."""
    return filters.sequence_filter(_lf_records(spark, tables))


def daily_sequence_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Valid dated records per date whose code contains 01."""
    return agg.daily_sequence_counts(_records(spark, tables))


def daily_unique_visitors(spark: SparkSession, tables: str) -> DataFrame:
    """Exact distinct users per event date."""
    return agg.daily_unique_visitors(_records(spark, tables))


def daily_resource_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Used and flagged returned amounts per event date."""
    return agg.daily_resource_totals(_records(spark, tables))


def hourly_resource_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Used and returned amounts per event date and hour."""
    return agg.hourly_resource_totals(_records(spark, tables))


def resource_cleaning(spark: SparkSession, tables: str) -> DataFrame:
    """Raw lines with 32-bit amounts and used >= returned."""
    return filters.resource_cleaning(_lf_records(spark, tables))


def full_log_run(spark: SparkSession, tables: str) -> DataFrame:
    """All eight jobs together, each written to its own folder; returns the counters of all."""
    log = read_action_log(spark, tables)
    return log_run.run_jobs(log_records(log), log_records(log, LF), shared_dir(spark, "log-run"))


# Reports, counters and quarantines ---------------------------------------------

def symbol_count_report(spark: SparkSession, tables: str) -> DataFrame:
    return quality.symbol_count_report(_records(spark, tables))


def sequence_filter_report(spark: SparkSession, tables: str) -> DataFrame:
    return quality.sequence_filter_report(_lf_records(spark, tables))


def sequence_count_report(spark: SparkSession, tables: str) -> DataFrame:
    return quality.sequence_count_report(_records(spark, tables))


def hourly_resource_report(spark: SparkSession, tables: str) -> DataFrame:
    return quality.hourly_resource_report(_records(spark, tables))


def cleaning_report(spark: SparkSession, tables: str) -> DataFrame:
    return quality.cleaning_report(_lf_records(spark, tables))


def action_symbol_counters(spark: SparkSession, tables: str) -> DataFrame:
    return quality.quality_counters(_records(spark, tables), "action_symbol_counts")


def daily_symbol_counters(spark: SparkSession, tables: str) -> DataFrame:
    return quality.quality_counters(_records(spark, tables), "daily_action_symbol_counts")


def sequence_filter_counters(spark: SparkSession, tables: str) -> DataFrame:
    return quality.quality_counters(_lf_records(spark, tables), "sequence_filter")


def daily_sequence_counters(spark: SparkSession, tables: str) -> DataFrame:
    return quality.quality_counters(_records(spark, tables), "daily_sequence_counts")


def visitor_counters(spark: SparkSession, tables: str) -> DataFrame:
    return quality.quality_counters(_records(spark, tables), "daily_unique_visitors")


def daily_resource_counters(spark: SparkSession, tables: str) -> DataFrame:
    return quality.quality_counters(_records(spark, tables), "daily_resource_totals")


def hourly_resource_counters(spark: SparkSession, tables: str) -> DataFrame:
    return quality.quality_counters(_records(spark, tables), "hourly_resource_totals")


def cleaning_counters(spark: SparkSession, tables: str) -> DataFrame:
    return quality.quality_counters(_lf_records(spark, tables), "resource_cleaning")


def quarantine_code(spark: SparkSession, tables: str) -> DataFrame:
    return _written(quality.quarantine(_records(spark, tables), "code"), "quarantine-code")


def quarantine_code_dated(spark: SparkSession, tables: str) -> DataFrame:
    return _written(quality.quarantine(_records(spark, tables), "code_dated"), "quarantine-code_dated")


def quarantine_visitor(spark: SparkSession, tables: str) -> DataFrame:
    return _written(quality.quarantine(_records(spark, tables), "visitor"), "quarantine-visitor")


def quarantine_hourly(spark: SparkSession, tables: str) -> DataFrame:
    return _written(quality.quarantine(_records(spark, tables), "hourly"), "quarantine-hourly")


def quarantine_daily(spark: SparkSession, tables: str) -> DataFrame:
    return _written(quality.quarantine(_records(spark, tables), "daily"), "quarantine-daily")


def quarantine_clean(spark: SparkSession, tables: str) -> DataFrame:
    q = quality.quarantine(_lf_records(spark, tables), "clean")
    return _written(q.select("stored_name", "line_no", "line", "reject_reason"), "quarantine-clean")


def daily_quality_trend(spark: SparkSession, tables: str) -> DataFrame:
    """Rejected records of every rule set per date and first failed check."""
    return quality.daily_quality_trend(_records(spark, tables), _lf_records(spark, tables))


def rejected_line_shapes(spark: SparkSession, tables: str) -> DataFrame:
    """What the records that the hourly totals reject look like."""
    return quality.rejected_line_shapes(_records(spark, tables))


def host_quality_report(spark: SparkSession, tables: str) -> DataFrame:
    """Accepted and rejected records per uploading host."""
    return quality.host_quality_report(_records(spark, tables), read_table(spark, tables, "uploads"))


def file_quality_report(spark: SparkSession, tables: str) -> DataFrame:
    return quality.file_quality_report(_records(spark, tables))


# Reading and parsing -----------------------------------------------------------

def log_records_default(spark: SparkSession, tables: str) -> DataFrame:
    """Records under the default line-end rule (CR, LF or CR LF)."""
    return _records(spark, tables)


def log_records_lf(spark: SparkSession, tables: str) -> DataFrame:
    """Records under the LF-only rule."""
    return _lf_records(spark, tables)


def parse_log(spark: SparkSession, tables: str) -> DataFrame:
    return parsing.parse_log(_records(spark, tables))


# Symbols, sequences and visitors -----------------------------------------------

def action_code_counts(spark: SparkSession, tables: str) -> DataFrame:
    return agg.action_code_counts(_records(spark, tables))


def symbol_pair_counts(spark: SparkSession, tables: str) -> DataFrame:
    return agg.symbol_pair_counts(_records(spark, tables))


def daily_symbol_share(spark: SparkSession, tables: str) -> DataFrame:
    return agg.daily_symbol_share(_records(spark, tables))


def watched_sequence_daily_counts(spark: SparkSession, tables: str) -> DataFrame:
    return filters.watched_sequence_daily_counts(_records(spark, tables), read_table(spark, tables, "watch_sequences"))


def watchlist_sequence_filter(spark: SparkSession, tables: str) -> DataFrame:
    """Raw lines that hold each watched sequence, written with a folder for each watch entry."""
    kept = filters.watchlist_sequence_filter(_lf_records(spark, tables), read_table(spark, tables, "watch_sequences"))
    return _written(kept, "watched-lines", "seq_id").select("seq_id", "line")


def hourly_unique_visitors(spark: SparkSession, tables: str) -> DataFrame:
    return visitors.hourly_unique_visitors(_records(spark, tables))


def daily_top_users_by_usage(spark: SparkSession, tables: str) -> DataFrame:
    return visitors.daily_top_users_by_usage(_records(spark, tables))


def user_daily_activity(spark: SparkSession, tables: str) -> DataFrame:
    return visitors.user_daily_activity(_records(spark, tables))


def daily_dominant_user(spark: SparkSession, tables: str) -> DataFrame:
    return visitors.daily_dominant_user(_records(spark, tables))


def daily_new_visitors(spark: SparkSession, tables: str) -> DataFrame:
    return visitors.daily_new_visitors(_records(spark, tables))


def visitor_retention_cohorts(spark: SparkSession, tables: str) -> DataFrame:
    """Which share of the users first seen on a date is active again on later dates."""
    return sessions.visitor_retention_cohorts(_records(spark, tables))


def user_sessions(spark: SparkSession, tables: str) -> DataFrame:
    """Each user's sessions, parted by more than 30 minutes without a record."""
    return sessions.user_sessions(_records(spark, tables))


def action_transitions(spark: SparkSession, tables: str) -> DataFrame:
    """How often one action code follows another within a session."""
    return sessions.action_transitions(_records(spark, tables))


def cumulative_unique_visitors(spark: SparkSession, tables: str) -> DataFrame:
    return visitors.cumulative_unique_visitors(_records(spark, tables))


def approx_daily_unique_visitors(spark: SparkSession, tables: str) -> DataFrame:
    return visitors.approx_daily_unique_visitors(_records(spark, tables))


def approx_frequent_users(spark: SparkSession, tables: str) -> DataFrame:
    return visitors.approx_frequent_users(_records(spark, tables))


# Resources ---------------------------------------------------------------------

def clean_daily_resource_totals(spark: SparkSession, tables: str) -> DataFrame:
    return resources.clean_daily_resource_totals(_lf_records(spark, tables))


def clean_hourly_resource_totals(spark: SparkSession, tables: str) -> DataFrame:
    return resources.clean_hourly_resource_totals(_lf_records(spark, tables))


def dedup_hourly_resource_totals(spark: SparkSession, tables: str) -> DataFrame:
    return resources.dedup_hourly_resource_totals(_records(spark, tables))


def hourly_usage_profile(spark: SparkSession, tables: str) -> DataFrame:
    return resources.hourly_usage_profile(_records(spark, tables))


def daily_hourly_total_gap(spark: SparkSession, tables: str) -> DataFrame:
    return resources.daily_hourly_total_gap(_records(spark, tables))


def flag_mismatch_counts(spark: SparkSession, tables: str) -> DataFrame:
    return resources.flag_mismatch_counts(_records(spark, tables))


def hourly_usage_anomalies(spark: SparkSession, tables: str) -> DataFrame:
    return resources.hourly_usage_anomalies(_records(spark, tables))


def approx_daily_used_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    return resources.approx_daily_used_quantiles(_records(spark, tables))


def hourly_report_export(spark: SparkSession, tables: str) -> DataFrame:
    """Writes the hourly totals as TAB-separated lines to at most 6 files and returns the lines written."""
    path = shared_dir(spark, "hourly-report")
    sinks.write_report(agg.hourly_resource_totals(_records(spark, tables)), path, ["event_date", "event_hour"], num_files=6)
    return spark.read.option("lineSep", "\n").text(path).withColumnRenamed("value", "text")


# Files, uploads and hosts ------------------------------------------------------

def duplicate_records(spark: SparkSession, tables: str) -> DataFrame:
    return files.duplicate_records(_records(spark, tables))


def stored_file_copies(spark: SparkSession, tables: str) -> DataFrame:
    return files.stored_file_copies(read_action_log(spark, tables))


def partial_file_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Stored files largely contained in another one."""
    return file_overlap.partial_file_copies(_records(spark, tables))


def late_records(spark: SparkSession, tables: str) -> DataFrame:
    return files.late_records(_records(spark, tables))


def out_of_order_records(spark: SparkSession, tables: str) -> DataFrame:
    return files.out_of_order_records(_records(spark, tables))


def upload_outcomes_daily(spark: SparkSession, tables: str) -> DataFrame:
    return files.upload_outcomes_daily(read_table(spark, tables, "uploads"))


def per_host_daily_totals(spark: SparkSession, tables: str) -> DataFrame:
    return files.per_host_daily_totals(_records(spark, tables), read_table(spark, tables, "uploads"))


# Landing, publishing and profiles (these write under spark.checkpoint.dir) -----

def log_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Land every stored file, then reconcile each landed file with its upload."""
    log = read_action_log(spark, tables)
    landed = landing.land_batch(spark, log, shared_dir(spark, "landing"))
    return files.file_reconciliation(log, landed, read_table(spark, tables, "uploads"))


def landing_merge(spark: SparkSession, tables: str) -> DataFrame:
    """Upsert the whole log into a landing table and return the table."""
    log = read_action_log(spark, tables)
    path = shared_dir(spark, "landing-merge")
    table = landing.merge_into_landing(spark, log, path)
    return table.select("stored_name", "line_no", "line")


def user_record_erasure(spark: SparkSession, tables: str, users: tuple[str, ...] = ("530617",)) -> DataFrame:
    """Land the whole log, erase the records of ``users`` and return what is left."""
    path = shared_dir(spark, "landing-erasure")
    landing.merge_into_landing(spark, read_action_log(spark, tables), path)
    return landing.erase_users(spark, path, list(users)).select("stored_name", "line_no", "line")


def log_table_publish(spark: SparkSession, tables: str) -> DataFrame:
    """Publish the parsed log as catalog table ``action_log_records``."""
    rows = parsing.log_table_rows(_records(spark, tables))
    return sinks.publish_log_table(spark, rows, "action_log_records", shared_dir(spark, "published"))


def visitor_profile_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """Merge all stored files into a profile table and return the table."""
    log = read_action_log(spark, tables)
    store = shared_dir(spark, "profiles")
    profiles.merge_visitor_batch(spark, log, store)
    return profiles.visitor_profiles(spark, store)


def range_unique_visitors(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated users of each 1, 7 and 28 days, from stored sketches."""
    store = shared_dir(spark, "visitor-sketches")
    visitor_sketches.add_visitors(spark, _records(spark, tables), store)
    return visitor_sketches.range_unique_visitors(spark, store)


def user_history_table(spark: SparkSession, tables: str) -> DataFrame:
    """Publish each user's records in time order as catalog table ``user_history``."""
    return sinks.publish_user_history(spark, sessions.user_history(_records(spark, tables)), "user_history", shared_dir(spark, "user-history"))


def daily_summary_refresh(spark: SparkSession, tables: str) -> DataFrame:
    """Merge all stored files into a daily summary and return the summary."""
    store = shared_dir(spark, "daily-summary")
    daily_summary.merge_files(spark, read_action_log(spark, tables), store)
    return daily_summary.daily_summary(spark, store)


def daily_total_revisions(spark: SparkSession, tables: str) -> DataFrame:
    """How late files revised the totals of each date, day by day."""
    store = shared_dir(spark, "daily-revisions")
    daily_summary.merge_files(spark, read_action_log(spark, tables), store, count_repeats=True)
    return daily_summary.total_revisions(spark, store)


# Streams (run to completion over the rows present, then read the result) -----

def _stream_dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    base = shared_dir(spark, name)
    return f"{base}/out", f"{base}/checkpoint"


def _source(tables: str, name: str = "action_log") -> str:
    return f"{tables.rstrip('/')}/{name}.parquet"


def stream_hourly_resource_totals(spark: SparkSession, tables: str) -> DataFrame:
    out, ckpt = _stream_dirs(spark, "stream-hourly")
    streams.hourly_totals_stream(spark, _source(tables), out, ckpt).awaitTermination()
    return streams.latest_values(spark, out, ["event_date", "event_hour"], streams.HOURLY_SCHEMA)


def stream_daily_unique_visitors(spark: SparkSession, tables: str) -> DataFrame:
    out, ckpt = _stream_dirs(spark, "stream-visitors")
    streams.daily_visitors_stream(spark, _source(tables), out, ckpt).awaitTermination()
    return streams.latest_values(spark, out, ["event_date"], streams.VISITOR_SCHEMA)


def stream_hourly_quality_counters(spark: SparkSession, tables: str) -> DataFrame:
    out, ckpt = _stream_dirs(spark, "stream-quality")
    streams.hourly_quality_stream(spark, _source(tables), out, ckpt).awaitTermination()
    return streams.hourly_quality_counters(spark, out)


def stream_sequence_filter(spark: SparkSession, tables: str) -> DataFrame:
    out, ckpt = _stream_dirs(spark, "stream-filter")
    streams.sequence_filter_stream(spark, _source(tables), out, ckpt).awaitTermination()
    return streams.read_kept_lines(spark, out)


def stream_log_ingest(spark: SparkSession, tables: str) -> DataFrame:
    out, ckpt = _stream_dirs(spark, "stream-ingest")
    streams.log_ingest_stream(spark, _source(tables), out, ckpt).awaitTermination()
    return landing.read_landing(spark, out).select("stored_name", "line_no", "line")


def stream_event_time_usage(spark: SparkSession, tables: str) -> DataFrame:
    out, ckpt = _stream_dirs(spark, "stream-windows")
    streams.event_time_usage_stream(spark, _source(tables), out, ckpt).awaitTermination()
    return spark.read.schema(streams.USAGE_SCHEMA).parquet(out)


def stream_upload_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    """Which stored files were announced by an upload, landed, or both, from one stream of each."""
    (uploads, ckpt), (landed, landed_ckpt) = _stream_dirs(spark, "stream-uploads"), _stream_dirs(spark, "stream-landed")
    queries = [
        reconciliation.uploads_seen_stream(spark, _source(tables, "uploads"), uploads, ckpt),
        reconciliation.files_seen_stream(spark, _source(tables), landed, landed_ckpt),
    ]
    for query in queries:
        query.awaitTermination()
    return reconciliation.upload_reconciliation(spark, uploads, landed)
