"""User sessions and visitor cohorts.

One scripted user writes about a tenth of all records, so no window here runs
over a user's records: they are first cut into runs within pieces of time, and
only those runs are put in order per user.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from actionlog.functions.amounts import exact_sum
from actionlog.functions.log_format import FIELDS, STANDARD, LogFormat
from actionlog.functions.text import field, integer, java_split, symbol_count, utf16_length
from actionlog.operators.aggregates import hourly_accepted
from actionlog.operators.visitors import calendar_date, dated_visitors

CLOCK_TIME = "^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\\z"


def event_at(date: Column, time: Column) -> Column:
    """Date and time as one timestamp without zone, NULL unless both are real and fully written."""
    whole = calendar_date(date).isNotNull() & time.rlike(CLOCK_TIME)
    return F.when(whole, F.concat_ws(" ", date, time).try_cast("timestamp_ntz"))


def timed_records(records: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """Records that the hourly totals accept, with a user and a real date and time.

    Columns: user_id, at (the event time), text (the trimmed record, by which
    copies are told) and those in ``keep``.
    """
    v = hourly_accepted(records, ("text", "user_id", "event_date", "event_time", *keep))
    v = v.select("user_id", event_at(F.col("event_date"), F.col("event_time")).alias("at"), "text", *keep)
    return v.where((F.col("user_id") != "") & F.col("at").isNotNull())


def user_sessions(records: DataFrame, gap_minutes: int = 30, piece_seconds: int = 600) -> DataFrame:
    """Sessions of each user, parted by more than ``gap_minutes`` without a record.

    Takes records that the hourly totals accept, with a user and a real date and
    time; copies of a record count once.  Columns: user_id, session_start,
    session_end, records, total_used, total_returned.

    Records are joined within pieces of a user's time first, so that each is
    shuffled once; what goes on to the user is a row for each run of them.
    """
    # The text holds the amounts, which are therefore read from it after the shuffle.
    amount = lambda name: integer(field(java_split(F.col("text")), FIELDS.index(name)))
    moments = _in_pieces(records, (), piece_seconds).select(
        "user_id", "piece", F.col("at").alias("start"), F.col("at").alias("end"), F.lit(1).alias("records"),
        amount("used_text").alias("used"), amount("returned_text").alias("returned"),
    )
    runs = _joined(moments, ["user_id", "piece"], gap_minutes).drop("piece", "run")
    return _joined(runs, ["user_id"], gap_minutes).select(
        "user_id", F.col("start").alias("session_start"), F.col("end").alias("session_end"),
        "records", F.col("used").try_cast("bigint").alias("total_used"), F.col("returned").try_cast("bigint").alias("total_returned"),
    )


def _joined(spans: DataFrame, by: list[str], gap_minutes: int) -> DataFrame:
    """Joins spans (start, end, sums) of the same ``by`` that follow each other within the gap."""
    order = Window.partitionBy(*by).orderBy("start")
    late = F.col("start") > F.lag("end").over(order) + F.make_dt_interval(mins=F.lit(gap_minutes))
    marked = spans.withColumn("late", F.when(late, 1).otherwise(0))
    return marked.withColumn("run", F.sum("late").over(order)).groupBy(*by, "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end"),
        F.sum("records").alias("records"), exact_sum("used").alias("used"), exact_sum("returned").alias("returned"),
    )


def _in_pieces(records: DataFrame, keep: tuple[str, ...], piece_seconds: int) -> DataFrame:
    """Distinct timed records, each piece of a user's time together in one task.

    A piece covers ``piece_seconds``, so the user who writes a tenth of all
    records is spread over as many tasks as anyone else of that many records.
    """
    seconds = F.unix_seconds(F.col("at").cast("timestamp"))
    rows = timed_records(records, keep).withColumn("piece", F.floor(seconds / piece_seconds)).repartition("user_id", "piece")
    # Copies stand next to each other in the order that the callers' windows need anyway.
    previous = F.lag("text").over(Window.partitionBy("user_id", "piece").orderBy("at", "text"))
    return rows.withColumn("previous", previous).where("previous is null or previous != text").drop("previous")


def action_transitions(records: DataFrame, gap_minutes: int = 30, piece_seconds: int = 600, log_format: LogFormat = STANDARD) -> DataFrame:
    """How often one action code directly follows another within a session.

    Sessions are those of ``user_sessions``; records with invalid codes count
    for them, but are passed over.  Records of the same second go by their
    text.  A user's time is cut into pieces that are scanned apart from each
    other.  Each pair within a piece goes on as a row, and so does each piece,
    with its first and last valid code and the session breaks before them; the
    pieces are then put in order per user.  Columns: from_code, to_code, n, users.
    """
    # The text holds the code, which is therefore read from it after the shuffle.
    code = F.col("action_code")
    valid = (utf16_length(code) == log_format.code_length) & (symbol_count(code, log_format.symbols) == log_format.code_length)
    rows = _in_pieces(records, (), piece_seconds).withColumn("action_code", field(java_split(F.col("text")), FIELDS.index("action_code")))
    rows = rows.withColumn("code", F.when(valid, code))
    gap = F.make_dt_interval(mins=F.lit(gap_minutes))
    order = Window.partitionBy("user_id", "piece").orderBy("at", "text")
    until = order.rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("breaks", F.when(F.col("at") > F.lag("at").over(order) + gap, 1).otherwise(0))
    rows = rows.withColumn("breaks", F.sum("breaks").over(until))
    mark = F.when(F.col("code").isNotNull(), F.struct("code", "breaks"))
    rows = rows.select(
        "user_id", "piece", "at", "breaks", "code", F.min("at").over(until).alias("start"), F.lead("at").over(order).isNull().alias("ends"),
        F.first(mark, ignorenulls=True).over(until).alias("first"), F.last(mark, ignorenulls=True).over(until).alias("last"),
        F.last(mark, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1)).alias("before"),
    )
    follows = F.col("code").isNotNull() & (F.col("before.breaks") == F.col("breaks"))
    pair = {"user_id": F.col("user_id"), "within": F.col("piece"), "from_code": F.col("before.code"), "to_code": F.col("code")}
    # The last record of a piece has seen all of it, so it also stands for the piece.
    piece = {
        "user_id": F.col("user_id"), "within": F.lit(None), "from_code": F.lit(None), "to_code": F.col("first.code"), "to_breaks": F.col("first.breaks"),
        "start": F.col("start"), "end": F.col("at"), "breaks": F.col("breaks"), "last_code": F.col("last.code"), "last_breaks": F.col("last.breaks"),
    }
    either = F.array(
        F.when(follows, F.struct(*[pair.get(name, F.lit(None)).alias(name) for name in piece])),
        F.when(F.col("ends"), F.struct(*[c.alias(name) for name, c in piece.items()])),
    )
    steps = rows.select(F.explode(either).alias("step")).where("step is not null").select("step.*")
    # Pairs have their piece in ``within`` and pieces have NULL, so only pieces meet others of their user.
    by_user = Window.partitionBy("user_id", "within").orderBy("start")
    steps = steps.withColumn("late", F.when(F.col("start") > F.lag("end").over(by_user) + gap, 1).otherwise(0))
    earlier = F.sum(F.col("late") + F.col("breaks")).over(by_user.rowsBetween(Window.unboundedPreceding, 0)) - F.col("breaks")
    steps = steps.withColumn("earlier", earlier)
    end = F.when(F.col("last_code").isNotNull(), F.struct(F.col("last_code").alias("code"), (F.col("earlier") + F.col("last_breaks")).alias("breaks")))
    steps = steps.withColumn("before", F.last(end, ignorenulls=True).over(by_user.rowsBetween(Window.unboundedPreceding, -1)))
    across = F.when(F.col("before.breaks") == F.col("earlier") + F.col("to_breaks"), F.col("before.code"))
    pairs = steps.select("user_id", F.coalesce("from_code", across).alias("from_code"), "to_code").where("from_code is not null")
    by_user_and_pair = pairs.groupBy("from_code", "to_code", "user_id").agg(F.count(F.lit(1)).alias("n"))
    return by_user_and_pair.groupBy("from_code", "to_code").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("users"))


def user_history(records: DataFrame, piece_seconds: int = 3600) -> DataFrame:
    """Every distinct timed record with its place in its user's history.

    Records of the same second go by their text.  Places are counted within
    pieces of a user's time and moved on by the records of earlier pieces.
    Columns: user_id, position (from 1), event_time, action_code, used,
    returned, seconds_since_previous (NULL at position 1).
    """
    # With the same rows and columns on both sides of the join below, the log is parsed and shuffled once.
    rows = _in_pieces(records, ("action_code", "used", "returned"), piece_seconds).where("user_id is not null and piece is not null")
    last = F.max(F.struct("at", "text", "action_code", "used", "returned"))
    pieces = rows.groupBy("user_id", "piece").agg(F.count(F.lit(1)).alias("n"), last.alias("last")).select("user_id", "piece", "n", F.col("last.at").alias("end"))
    order = Window.partitionBy("user_id", "piece").orderBy("at", "text")
    rows = rows.select("*", F.row_number().over(order).alias("place"), F.lag("at").over(order).alias("previous"))
    by_user = Window.partitionBy("user_id").orderBy("piece")
    earlier = F.coalesce(F.sum("n").over(by_user.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    pieces = pieces.select("user_id", "piece", earlier.alias("earlier"), F.lag("end").over(by_user).alias("before"))
    seconds = lambda c: F.unix_seconds(c.cast("timestamp"))
    return rows.join(pieces, ["user_id", "piece"]).select(
        "user_id", (F.col("earlier") + F.col("place")).alias("position"), F.col("at").alias("event_time"), "action_code", "used", "returned",
        (seconds(F.col("at")) - seconds(F.coalesce("previous", "before"))).alias("seconds_since_previous"),
    )


def visitor_retention_cohorts(records: DataFrame) -> DataFrame:
    """How many users first seen on a date come back each number of days later.

    Columns: cohort_date, days_later, cohort_users, active_users, active_share.
    """
    days = dated_visitors(records).select("user_id", "_day").distinct()
    first = F.min("_day").over(Window.partitionBy("user_id"))
    cells = days.select(first.alias("_first"), F.date_diff("_day", first).alias("days_later"))
    active = cells.groupBy("_first", "days_later").agg(F.count(F.lit(1)).alias("active_users"))
    size = F.max(F.when(F.col("days_later") == 0, F.col("active_users"))).over(Window.partitionBy("_first"))
    return active.select(
        F.date_format("_first", "yyyy-MM-dd").alias("cohort_date"), "days_later", size.alias("cohort_users"),
        "active_users", (F.col("active_users") / size).alias("active_share"),
    )
