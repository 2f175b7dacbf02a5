"""DuckDB SQL restating what the log jobs compute, as an independent check.

The tables are registered as views under their own names (``action_log``,
``uploads``, ``watch_sequences``).  The text rules of ``functions.text`` are
restated with DuckDB's functions: trimming characters up to U+0020, a comma
split that drops trailing empty fields, UTF-16 code-unit lengths, and
integers gated by a sign-and-digits pattern.  Each constant below is one
query, named after the job it checks.
"""

from __future__ import annotations

from actionlog.functions.text import _ASCII_DIGITS, _WIDE_DIGITS


def _q(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def _trim(x: str) -> str:
    return f"regexp_replace({x}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"


def _u16(x: str) -> str:
    return f"(length({x}) + length(regexp_replace({x}, '[^\\x{{10000}}-\\x{{10FFFF}}]', '', 'g')))"


def _int(x: str, t: str = "BIGINT") -> str:
    return (
        f"(CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+') THEN TRY_CAST({x} AS {t}) "
        f"WHEN regexp_full_match({x}, '[+-]?\\p{{Nd}}+') "
        f"THEN TRY_CAST(translate({x}, {_q(_WIDE_DIGITS)}, {_q(_ASCII_DIGITS)}) AS {t}) END)"
    )


def _hour_ok(h: str) -> str:
    return f"coalesce({_u16(h)} = 2 AND {_int(h, 'INTEGER')} BETWEEN 0 AND 23, false)"


def _records(lf: bool, p: str = "") -> str:
    bom = "CASE WHEN line_no = 1 AND starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END"
    if lf:
        return f"{p}recs AS (SELECT stored_name, line_no, 1 AS piece, {bom} AS record FROM action_log)"
    return (
        f"{p}split AS (SELECT stored_name, line_no, "
        f"string_split(regexp_replace({bom}, '\\r$', ''), chr(13)) AS parts FROM action_log), "
        f"{p}recs0 AS (SELECT stored_name, line_no, parts, unnest(range(1, len(parts) + 1)) AS piece FROM {p}split), "
        f"{p}recs AS (SELECT stored_name, line_no, CAST(piece AS INTEGER) AS piece, parts[piece] AS record FROM {p}recs0)"
    )


def _field(i: int, parts: str = "parts") -> str:
    return _trim(f"{parts}[{i}]")


_NAMES = ("user_id", "event_date", "event_time", "action_code", "used_text", "flag_text", "returned_text")


def _fields(trim: bool, src: str = "recs", p: str = "") -> str:
    text = _trim("record") if trim else "record"
    cols = ", ".join(f"{_field(i)} AS {n}" for i, n in enumerate(_NAMES, 1))
    return (
        f"{p}t0 AS (SELECT *, {text} AS text FROM {src}), "
        f"{p}t1 AS (SELECT *, string_split(rtrim(text, ','), ',') AS parts FROM {p}t0), "
        f"{p}flds AS (SELECT stored_name, line_no, piece, record, text, "
        "CASE WHEN text = '' THEN 1 WHEN rtrim(text, ',') = '' THEN 0 ELSE len(parts) END AS n_fields, "
        f"{cols} FROM {p}t1)"
    )


_CODE_COLS = (
    f"{_u16('action_code')} AS code_units, "
    "4 - length(regexp_replace(action_code, '[^0-9l-q]', '', 'g')) AS bad_units"
)

_PROFILE_SQL = {
    "code": (
        True,
        _CODE_COLS,
        "CASE WHEN text = '' THEN 'EMPTY_LINES' WHEN n_fields <> 7 THEN 'INVALID_FIELD_COUNT' "
        "WHEN code_units <> 4 THEN 'INVALID_CODE_LENGTH' WHEN bad_units > 0 THEN 'INVALID_CHAR_CODE' END",
    ),
    "code_dated": (
        True,
        _CODE_COLS,
        "CASE WHEN text = '' THEN 'EMPTY_LINES' WHEN n_fields <> 7 THEN 'INVALID_FIELD_COUNT' "
        "WHEN event_date = '' THEN 'MISSING_DATE' "
        "WHEN code_units <> 4 THEN 'INVALID_CODE_LENGTH' WHEN bad_units > 0 THEN 'INVALID_CHAR_CODE' END",
    ),
    "visitor": (
        True,
        "NULL AS unused",
        "CASE WHEN text = '' THEN 'EMPTY_LINES' WHEN n_fields <> 7 THEN 'INVALID_FIELD_COUNT' "
        "WHEN user_id = '' OR event_date = '' THEN 'MISSING_DATA' END",
    ),
    "hourly": (
        True,
        f"split_part(event_time, ':', 1) AS event_hour, {_int('used_text')} AS used, {_int('returned_text')} AS returned",
        "CASE WHEN text = '' THEN 'EMPTY_LINES' WHEN n_fields <> 7 THEN 'INVALID_FIELD_COUNT' "
        "WHEN event_date = '' OR event_time = '' THEN 'MISSING_DATE_TIME' "
        f"WHEN NOT {_hour_ok('event_hour')} THEN 'INVALID_TIME_FORMAT' "
        "WHEN used IS NULL OR returned IS NULL THEN 'NUMBER_FORMAT_ERROR' "
        "WHEN used < 0 OR returned < 0 THEN 'INVALID_RESOURCE_VALUE' END",
    ),
    "daily": (
        False,
        f"{_int('used_text')} AS used, CASE WHEN lower(flag_text) = 'true' THEN {_int('returned_text')} "
        "ELSE CAST(0 AS BIGINT) END AS returned",
        "CASE WHEN n_fields <> 7 THEN 'INVALID_FIELD_COUNT' "
        "WHEN used IS NULL OR returned IS NULL THEN 'INVALID_NUMBER' END",
    ),
    "clean": (
        False,
        f"{_int('used_text', 'INTEGER')} AS used, {_int('returned_text', 'INTEGER')} AS returned",
        "CASE WHEN n_fields <> 7 THEN 'INVALID_FIELD_COUNT' "
        "WHEN used IS NULL OR returned IS NULL THEN 'NUMBER_FORMAT_ERROR' "
        "WHEN used < returned THEN 'INVALID_RESOURCE_RATIO' END",
    ),
}


def _validated(profile: str, lf: bool = False, p: str = "", with_: bool = True) -> str:
    """CTEs ending in ``{p}v``: every record with its typed columns and ``reason``."""
    trim, typed, reason = _PROFILE_SQL[profile]
    return (
        ("WITH " if with_ else "")
        + f"{_records(lf, p)}, {_fields(trim, f'{p}recs', p)}, "
        f"{p}typed AS (SELECT *, {typed} FROM {p}flds), "
        f"{p}v AS (SELECT *, {reason} AS reason FROM {p}typed) "
    )


_HOURLY = _validated("hourly")

HOURLY_RESOURCE_TOTALS = _HOURLY + (
    "SELECT event_date, event_hour, CAST(sum(used) AS BIGINT) AS total_used, "
    "CAST(sum(returned) AS BIGINT) AS total_returned FROM v WHERE reason IS NULL GROUP BY 1, 2"
)

ACTION_SYMBOL_COUNTS = _validated("code") + (
    ", s AS (SELECT unnest(string_split(action_code, '')) AS symbol FROM v "
    "WHERE reason IS NULL OR reason = 'INVALID_CHAR_CODE') "
    "SELECT symbol, CAST(count(*) AS BIGINT) AS n FROM s WHERE regexp_full_match(symbol, '[0-9l-q]') GROUP BY 1"
)

DAILY_ACTION_SYMBOL_COUNTS = _validated("code_dated") + (
    ", s AS (SELECT event_date, unnest(string_split(action_code, '')) AS symbol FROM v "
    "WHERE reason IS NULL OR reason = 'INVALID_CHAR_CODE') "
    "SELECT event_date, symbol, CAST(count(*) AS BIGINT) AS n FROM s "
    "WHERE regexp_full_match(symbol, '[0-9l-q]') GROUP BY 1, 2"
)

SEQUENCE_FILTER = _validated("code", lf=True) + (
    "SELECT record AS line FROM v WHERE reason IS NULL AND contains(action_code, '01')"
)

DAILY_SEQUENCE_COUNTS = _validated("code_dated") + (
    "SELECT event_date, CAST(count(*) AS BIGINT) AS n FROM v "
    "WHERE reason IS NULL AND contains(action_code, '01') GROUP BY 1"
)

DAILY_UNIQUE_VISITORS = _validated("visitor") + (
    "SELECT event_date, CAST(count(DISTINCT user_id) AS BIGINT) AS unique_visitors FROM v "
    "WHERE reason IS NULL GROUP BY 1"
)

DAILY_RESOURCE_TOTALS = _validated("daily") + (
    "SELECT event_date, CAST(sum(used) AS BIGINT) AS total_used, CAST(sum(returned) AS BIGINT) AS total_returned "
    "FROM v WHERE reason IS NULL GROUP BY 1"
)

RESOURCE_CLEANING = _validated("clean", lf=True) + "SELECT record AS line FROM v WHERE reason IS NULL"

HOURLY_RESOURCE_REPORT = _HOURLY + (
    "SELECT CAST(count(*) AS BIGINT) AS input_records, CAST(count_if(reason IS NULL) AS BIGINT) AS valid_records, "
    "CAST(count_if(reason IS NOT NULL) AS BIGINT) AS skipped_records FROM v"
)

SEQUENCE_FILTER_REPORT = _validated("code", lf=True) + (
    "SELECT CAST(count(*) AS BIGINT) AS input_records, CAST(count_if(reason IS NULL) AS BIGINT) AS valid_records, "
    "CAST(count_if(reason IS NULL AND contains(action_code, '01')) AS BIGINT) AS matched_records FROM v"
)

SEQUENCE_COUNT_REPORT = _validated("code_dated") + (
    "SELECT CAST(count(*) AS BIGINT) AS input_records, CAST(count_if(reason IS NULL) AS BIGINT) AS valid_records, "
    "CAST(count_if(reason IS NULL AND contains(action_code, '01')) AS BIGINT) AS matched_records, "
    "CAST(count_if(reason IS NULL AND NOT contains(action_code, '01')) AS BIGINT) AS unmatched_records FROM v"
)

SYMBOL_COUNT_REPORT = _validated("code_dated") + (
    ", r AS (SELECT count(*) AS i, count_if(reason IS NULL) AS ok, "
    "coalesce(sum(CASE WHEN reason = 'INVALID_CHAR_CODE' THEN bad_units END), 0) AS bad, "
    "count_if(reason = 'INVALID_CHAR_CODE') AS badrec FROM v) "
    "SELECT CAST(i AS BIGINT) AS input_records, CAST(ok AS BIGINT) AS valid_records, "
    "CAST(bad AS BIGINT) AS invalid_char_codes, CAST(i - ok - bad AS BIGINT) AS other_errors, "
    "CAST(badrec AS BIGINT) AS invalid_char_records FROM r"
)

CLEANING_REPORT = _validated("clean", lf=True) + (
    ", r AS (SELECT count(*) AS i, count_if(reason IS NULL) AS o, "
    "count_if(reason = 'INVALID_RESOURCE_RATIO') AS bad FROM v) "
    "SELECT CAST(i AS BIGINT) AS input_records, CAST(o AS BIGINT) AS output_records, "
    "CAST(i - o AS BIGINT) AS filtered_records, CAST(bad AS BIGINT) AS invalid_ratio_records, "
    "CASE WHEN i = 0 THEN NULL ELSE CAST(round(CAST(o AS DECIMAL(38, 10)) * 100 / i, 2) AS DOUBLE) END "
    "AS retention_pct FROM r"
)


def _counters(profile: str, names: list[str], lf: bool = False, units: bool = False,
              valid: bool = True, match: str | None = None, zero: tuple[str, ...] = ()) -> str:
    parts = ["SELECT 'INPUT' AS counter_group, 'RECORDS' AS counter, CAST(count(*) AS BIGINT) AS value FROM v"]
    for n in names:
        group = "STATS" if n == "INVALID_NUMBER" else "DATA_QUALITY"
        if n == "INVALID_CHAR_CODE" and units:
            val = f"coalesce(sum(CASE WHEN reason = '{n}' THEN bad_units END), 0)"
        else:
            val = f"count_if(reason = '{n}')"
        parts.append(f"SELECT '{group}', '{n}', CAST({val} AS BIGINT) FROM v")
    for n in zero:
        parts.append(f"SELECT 'DATA_QUALITY', '{n}', CAST(0 AS BIGINT)")
    if valid:
        parts.append("SELECT 'DATA_QUALITY', 'VALID_RECORDS', CAST(count_if(reason IS NULL) AS BIGINT) FROM v")
    if match:
        parts.append(
            f"SELECT 'STAT', '{match}', CAST(count_if(reason IS NULL AND contains(action_code, '01')) AS BIGINT) FROM v"
        )
    return _validated(profile, lf) + " UNION ALL ".join(parts)


_CODE_NAMES = ["EMPTY_LINES", "INVALID_FIELD_COUNT", "INVALID_CODE_LENGTH", "INVALID_CHAR_CODE"]
_DATED_NAMES = ["EMPTY_LINES", "INVALID_FIELD_COUNT", "MISSING_DATE", "INVALID_CODE_LENGTH", "INVALID_CHAR_CODE"]
_HOURLY_NAMES = ["EMPTY_LINES", "INVALID_FIELD_COUNT", "MISSING_DATE_TIME", "INVALID_TIME_FORMAT",
                 "NUMBER_FORMAT_ERROR", "INVALID_RESOURCE_VALUE"]

ACTION_SYMBOL_COUNTERS = _counters("code", _CODE_NAMES, units=True)
DAILY_SYMBOL_COUNTERS = _counters("code_dated", _DATED_NAMES, units=True)
SEQUENCE_FILTER_COUNTERS = _counters("code", _CODE_NAMES, lf=True, match="SEQUENCE_01_FOUND")
DAILY_SEQUENCE_COUNTERS = _counters("code_dated", _DATED_NAMES, match="SEQUENCE_01L_FOUND")
VISITOR_COUNTERS = _counters("visitor", ["EMPTY_LINES", "INVALID_FIELD_COUNT", "MISSING_DATA"])
HOURLY_RESOURCE_COUNTERS = _counters("hourly", _HOURLY_NAMES)
DAILY_RESOURCE_COUNTERS = _counters("daily", ["INVALID_FIELD_COUNT", "INVALID_NUMBER"], valid=False)
CLEANING_COUNTERS = _counters(
    "clean", ["INVALID_FIELD_COUNT", "NUMBER_FORMAT_ERROR", "INVALID_RESOURCE_RATIO"], lf=True, valid=False,
    zero=("OTHER_ERRORS",),
)


def _quarantine(profile: str, lf: bool = False) -> str:
    cols = "stored_name, line_no, record AS line, reason AS reject_reason" if lf else (
        "stored_name, line_no, piece, record AS line, reason AS reject_reason")
    return _validated(profile, lf) + f"SELECT {cols} FROM v WHERE reason IS NOT NULL"


QUARANTINE_CODE = _quarantine("code")
QUARANTINE_CODE_DATED = _quarantine("code_dated")
QUARANTINE_VISITOR = _quarantine("visitor")
QUARANTINE_HOURLY = _quarantine("hourly")
QUARANTINE_DAILY = _quarantine("daily")
QUARANTINE_CLEAN = _quarantine("clean", lf=True)

DAILY_QUALITY_TREND = (
    "WITH " + ", ".join(_validated(name, name == "clean", f"{name}_", with_=False) for name in _PROFILE_SQL)
    + ", verdicts AS ("
    + " UNION ALL ".join(f"SELECT '{name}' AS rule_set, event_date, reason FROM {name}_v" for name in _PROFILE_SQL)
    + "), dated AS (SELECT rule_set, CASE WHEN regexp_full_match(event_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "AND TRY_CAST(event_date AS DATE) IS NOT NULL THEN event_date END AS day, reason FROM verdicts), "
    "cells AS (SELECT rule_set, day, reason, count(*) AS rejected FROM dated GROUP BY 1, 2, 3), "
    "sums AS (SELECT *, sum(rejected) OVER (PARTITION BY rule_set, day) AS records FROM cells) "
    "SELECT rule_set, day AS event_date, reason AS reject_reason, CAST(rejected AS BIGINT) AS rejected, "
    "CAST(records AS BIGINT) AS records FROM sums WHERE reason IS NOT NULL"
)

LOG_RECORDS = f"WITH {_records(False)} SELECT stored_name, line_no, piece, record FROM recs"

PARSE_LOG = f"WITH {_records(False)}, {_fields(True)} " + (
    "SELECT stored_name, line_no, piece, record AS line, "
    "CAST(CASE WHEN text = '' THEN 0 ELSE n_fields END AS INTEGER) AS n_fields, "
    "CASE WHEN text <> '' AND n_fields > 0 THEN user_id END AS user_id, "
    f"event_date, event_time, action_code, {_int('used_text')} AS used, "
    "CASE WHEN flag_text IS NULL THEN NULL ELSE lower(flag_text) = 'true' END AS is_returned, "
    f"{_int('returned_text')} AS returned FROM flds"
)

ACTION_CODE_COUNTS = _validated("code") + (
    "SELECT action_code, CAST(count(*) AS BIGINT) AS n FROM v WHERE reason IS NULL GROUP BY 1"
)

SYMBOL_PAIR_COUNTS = _validated("code") + (
    ", p AS (SELECT DISTINCT stored_name, line_no, piece, rid, substr(action_code, k, 2) AS pair FROM "
    "(SELECT *, row_number() OVER () AS rid FROM v WHERE reason IS NULL), range(1, 4) r(k)) "
    "SELECT substr(pair, 1, 1) AS first_symbol, substr(pair, 2, 1) AS second_symbol, "
    "CAST(count(*) AS BIGINT) AS n FROM p GROUP BY 1, 2"
)

DAILY_SYMBOL_SHARE = _validated("code_dated") + (
    ", s AS (SELECT event_date, unnest(string_split(action_code, '')) AS symbol FROM v "
    "WHERE reason IS NULL OR reason = 'INVALID_CHAR_CODE'), "
    "c AS (SELECT event_date, symbol, count(*) AS n FROM s WHERE regexp_full_match(symbol, '[0-9l-q]') GROUP BY 1, 2) "
    "SELECT event_date, symbol, CAST(n AS BIGINT) AS n, "
    "CAST(n AS DOUBLE) / sum(n) OVER (PARTITION BY event_date) AS share FROM c"
)

WATCHED_SEQUENCE_DAILY_COUNTS = _validated("code_dated") + (
    "SELECT w.seq_id, w.sequence, v.event_date, CAST(count(*) AS BIGINT) AS n FROM v "
    "JOIN watch_sequences w ON w.sequence IS NOT NULL AND contains(v.action_code, w.sequence) "
    "WHERE v.reason IS NULL GROUP BY 1, 2, 3"
)

WATCHLIST_SEQUENCE_FILTER = _validated("code", lf=True) + (
    "SELECT w.seq_id, v.record AS line FROM v "
    "JOIN watch_sequences w ON w.sequence IS NOT NULL AND contains(v.action_code, w.sequence) "
    "WHERE v.reason IS NULL"
)

HOURLY_UNIQUE_VISITORS = _validated("visitor") + (
    ", h AS (SELECT *, split_part(event_time, ':', 1) AS event_hour FROM v WHERE reason IS NULL) "
    "SELECT event_date, event_hour, CAST(count(DISTINCT user_id) AS BIGINT) AS unique_visitors FROM h "
    f"WHERE {_hour_ok('event_hour')} GROUP BY 1, 2"
)

DAILY_TOP_USERS_BY_USAGE = _HOURLY + (
    ", u AS (SELECT event_date, user_id, sum(used) AS total_used, count(*) AS records FROM v "
    "WHERE reason IS NULL AND user_id <> '' GROUP BY 1, 2), "
    "r AS (SELECT *, row_number() OVER (PARTITION BY event_date ORDER BY total_used DESC, "
    "CAST(user_id AS BLOB)) AS rank FROM u) "
    "SELECT event_date, CAST(rank AS INTEGER) AS rank, user_id, CAST(total_used AS BIGINT) AS total_used, "
    "CAST(records AS BIGINT) AS records FROM r WHERE rank <= 10"
)

USER_DAILY_ACTIVITY = _HOURLY + (
    "SELECT user_id, event_date, CAST(count(*) AS BIGINT) AS records, CAST(sum(used) AS BIGINT) AS total_used, "
    "CAST(sum(returned) AS BIGINT) AS total_returned, CAST(count(DISTINCT action_code) AS BIGINT) AS distinct_codes, "
    "CAST(min(CAST(event_time AS BLOB)) AS VARCHAR) AS first_time, "
    "CAST(max(CAST(event_time AS BLOB)) AS VARCHAR) AS last_time "
    "FROM v WHERE reason IS NULL AND user_id <> '' GROUP BY 1, 2"
)

DAILY_DOMINANT_USER = _validated("visitor") + (
    ", u AS (SELECT event_date, user_id, count(*) AS records FROM v WHERE reason IS NULL GROUP BY 1, 2), "
    "r AS (SELECT *, row_number() OVER (PARTITION BY event_date ORDER BY records DESC, CAST(user_id AS BLOB)) AS k, "
    "sum(records) OVER (PARTITION BY event_date) AS total_records FROM u) "
    "SELECT event_date, user_id, CAST(records AS BIGINT) AS records, CAST(total_records AS BIGINT) AS total_records, "
    "CAST(records AS DOUBLE) / total_records AS share FROM r WHERE k = 1"
)

_DATED_VISITORS = _validated("visitor") + (
    ", d AS (SELECT user_id, event_date FROM v WHERE reason IS NULL "
    "AND regexp_full_match(event_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "AND TRY_CAST(event_date AS DATE) IS NOT NULL), "
    "f AS (SELECT user_id, min(event_date) AS first_date FROM d GROUP BY 1) "
)

DAILY_NEW_VISITORS = _DATED_VISITORS + (
    "SELECT d.event_date, CAST(count(DISTINCT d.user_id) AS BIGINT) AS unique_visitors, "
    "CAST(count(DISTINCT CASE WHEN f.first_date = d.event_date THEN d.user_id END) AS BIGINT) AS new_visitors "
    "FROM d JOIN f USING (user_id) GROUP BY 1"
)

CUMULATIVE_UNIQUE_VISITORS = _DATED_VISITORS + (
    ", days AS (SELECT DISTINCT event_date FROM d) "
    "SELECT days.event_date, CAST(count(f.user_id) AS BIGINT) AS cumulative_visitors FROM days "
    "JOIN f ON f.first_date <= days.event_date GROUP BY 1"
)

VISITOR_RETENTION_COHORTS = _DATED_VISITORS + (
    ", c AS (SELECT first_date, CAST(count(*) AS BIGINT) AS cohort_users FROM f GROUP BY 1) "
    "SELECT first_date AS cohort_date, CAST(CAST(event_date AS DATE) - CAST(first_date AS DATE) AS INTEGER) AS days_later, "
    "cohort_users, CAST(count(DISTINCT user_id) AS BIGINT) AS active_users, "
    "count(DISTINCT user_id) / cohort_users AS active_share "
    "FROM d JOIN f USING (user_id) JOIN c USING (first_date) GROUP BY 1, 2, 3"
)

_IN_SESSIONS = _HOURLY + (
    ", d AS (SELECT DISTINCT text, user_id, event_date, event_time, action_code, used, returned FROM v WHERE reason IS NULL "
    "AND user_id <> '' AND regexp_full_match(event_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "AND regexp_full_match(event_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')), "
    "e AS (SELECT *, TRY_CAST(event_date || ' ' || event_time AS TIMESTAMP) AS moment FROM d), "
    "g AS (SELECT *, moment - lag(moment) OVER (PARTITION BY user_id ORDER BY moment) > INTERVAL 30 MINUTE AS late "
    "FROM e WHERE moment IS NOT NULL), "
    "s AS (SELECT *, count(*) FILTER (late) OVER (PARTITION BY user_id ORDER BY moment) AS session FROM g) "
)

USER_SESSIONS = _IN_SESSIONS + (
    "SELECT user_id, min(moment) AS session_start, max(moment) AS session_end, CAST(count(*) AS BIGINT) AS records, "
    "CAST(sum(used) AS BIGINT) AS total_used, CAST(sum(returned) AS BIGINT) AS total_returned "
    "FROM s GROUP BY user_id, session"
)

ACTION_TRANSITIONS = _IN_SESSIONS + (
    ", p AS (SELECT user_id, action_code, lag(action_code) OVER (PARTITION BY user_id, session ORDER BY moment, text) AS from_code "
    "FROM s WHERE regexp_full_match(action_code, '[0-9l-q]{4}')) "
    "SELECT from_code, action_code AS to_code, CAST(count(*) AS BIGINT) AS n, CAST(count(DISTINCT user_id) AS BIGINT) AS users "
    "FROM p WHERE from_code IS NOT NULL GROUP BY 1, 2"
)

USER_HISTORY_TABLE = _IN_SESSIONS + (
    "SELECT user_id, row_number() OVER w AS position, moment AS event_time, action_code, used, returned, "
    "CAST(epoch(moment) - epoch(lag(moment) OVER w) AS BIGINT) AS seconds_since_previous "
    "FROM s WINDOW w AS (PARTITION BY user_id ORDER BY moment, text)"
)

VISITOR_PROFILE_UPSERT = _HOURLY + (
    ", d AS (SELECT DISTINCT stored_name, line_no, piece, user_id, event_date, used, "
    "TRY_CAST(event_date || ' ' || event_time AS TIMESTAMP) AS moment FROM v WHERE reason IS NULL AND user_id <> '' "
    "AND regexp_full_match(event_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "AND regexp_full_match(event_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')) "
    "SELECT user_id, min(moment) AS first_seen, max(moment) AS last_seen, CAST(count(*) AS BIGINT) AS records, "
    "CAST(count(DISTINCT event_date) AS BIGINT) AS active_days, TRY_CAST(sum(used) AS BIGINT) AS total_used "
    "FROM d WHERE moment IS NOT NULL GROUP BY 1"
)

APPROX_DAILY_UNIQUE_VISITORS = _validated("visitor") + (
    "SELECT event_date, CAST(count(DISTINCT user_id) AS DOUBLE) AS approx_visitors FROM v "
    "WHERE reason IS NULL GROUP BY 1"
)

def _clean_then(profile: str) -> str:
    """Records kept by cleaning, re-split at CR and validated under ``profile``."""
    trim, typed, reason = _PROFILE_SQL[profile]
    ctyped, creason = _PROFILE_SQL["clean"][1], _PROFILE_SQL["clean"][2]
    kept_records = (
        "kept AS (SELECT stored_name, line_no, record AS line FROM ctyped "
        f"WHERE ({creason}) IS NULL), "
        "ksplit AS (SELECT stored_name, line_no, string_split(regexp_replace(line, '\\r$', ''), chr(13)) AS parts "
        "FROM kept), "
        "krecs0 AS (SELECT stored_name, line_no, parts, unnest(range(1, len(parts) + 1)) AS piece FROM ksplit), "
        "krecs AS (SELECT stored_name, line_no, CAST(piece AS INTEGER) AS piece, parts[piece] AS record FROM krecs0)"
    )
    return (
        f"WITH {_records(True, 'c')}, {_fields(False, 'crecs', 'c')}, "
        f"ctyped AS (SELECT *, {ctyped} FROM cflds), {kept_records}, "
        f"{_fields(trim, 'krecs', 'k')}, "
        f"typed AS (SELECT *, {typed} FROM kflds), "
        f"v AS (SELECT *, {reason} AS reason FROM typed) "
    )


CLEAN_DAILY_RESOURCE_TOTALS = _clean_then("daily") + (
    "SELECT event_date, CAST(sum(used) AS BIGINT) AS total_used, CAST(sum(returned) AS BIGINT) AS total_returned "
    "FROM v WHERE reason IS NULL GROUP BY 1"
)

CLEAN_HOURLY_RESOURCE_TOTALS = _clean_then("hourly") + (
    "SELECT event_date, event_hour, CAST(sum(used) AS BIGINT) AS total_used, "
    "CAST(sum(returned) AS BIGINT) AS total_returned FROM v WHERE reason IS NULL GROUP BY 1, 2"
)

DEDUP_HOURLY_RESOURCE_TOTALS = _HOURLY + (
    ", d AS (SELECT DISTINCT text, event_date, event_hour, used, returned FROM v WHERE reason IS NULL) "
    "SELECT event_date, event_hour, CAST(sum(used) AS BIGINT) AS total_used, "
    "CAST(sum(returned) AS BIGINT) AS total_returned, CAST(count(*) AS BIGINT) AS records FROM d GROUP BY 1, 2"
)

_HOURLY_TOTALS = _HOURLY + (
    ", h AS (SELECT event_date, event_hour, sum(used) AS total_used, sum(returned) AS total_returned "
    "FROM v WHERE reason IS NULL GROUP BY 1, 2) "
)

HOURLY_USAGE_PROFILE = _HOURLY_TOTALS + (
    "SELECT event_hour, CAST(count(*) AS BIGINT) AS days, CAST(avg(total_used) AS DOUBLE) AS mean_used, "
    "CAST(max(total_used) AS BIGINT) AS max_used, CAST(sum(total_returned) AS BIGINT) AS total_returned "
    "FROM h GROUP BY 1"
)

HOURLY_USAGE_ANOMALIES = _HOURLY_TOTALS + (
    ", hh AS (SELECT * FROM h WHERE regexp_full_match(event_hour, '[01][0-9]|2[0-3]')), "
    "s AS (SELECT event_hour, avg(total_used) AS mean_used, stddev_pop(total_used) AS stddev_used FROM hh GROUP BY 1) "
    "SELECT event_date, event_hour, CAST(total_used AS BIGINT) AS total_used, CAST(mean_used AS DOUBLE) AS mean_used, "
    "CAST(stddev_used AS DOUBLE) AS stddev_used, (total_used - mean_used) / stddev_used AS z "
    "FROM hh JOIN s USING (event_hour) WHERE stddev_used > 0 AND abs(total_used - mean_used) > 3 * stddev_used"
)

FLAG_MISMATCH_COUNTS = f"WITH {_records(False)}, {_fields(True)}, " + (
    f"t AS (SELECT event_date, {_int('used_text')} AS used, {_int('returned_text')} AS ret, "
    "coalesce(lower(flag_text) = 'true', false) AS flag FROM flds WHERE n_fields = 7) "
    "SELECT event_date, CAST(count(*) AS BIGINT) AS records, "
    "CAST(count_if(NOT flag AND ret IS NOT NULL AND ret <> 0) AS BIGINT) AS false_flag_with_return, "
    "CAST(count_if(flag AND (ret IS NULL OR ret = 0)) AS BIGINT) AS true_flag_without_return, "
    "CAST(count_if(used IS NOT NULL AND ret IS NOT NULL AND ret > used) AS BIGINT) AS returned_above_used "
    "FROM t GROUP BY 1"
)

DUPLICATE_RECORDS = f"WITH {_records(False)}, " + (
    f"t AS (SELECT {_trim('record')} AS record, stored_name FROM recs) "
    "SELECT record, CAST(count(*) AS BIGINT) AS copies, CAST(count(DISTINCT stored_name) AS BIGINT) AS stored_files "
    "FROM t WHERE record <> '' GROUP BY 1 HAVING count(*) > 1"
)

LATE_RECORDS = _HOURLY + (
    ", t AS (SELECT event_date, CAST(event_date AS DATE) AS d, "
    "CAST(to_timestamp(CAST(split_part(stored_name, '_', 1) AS BIGINT)) AT TIME ZONE 'UTC' AS DATE) AS up "
    "FROM v WHERE reason IS NULL AND regexp_full_match(event_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "AND TRY_CAST(event_date AS DATE) IS NOT NULL) "
    "SELECT event_date, CAST(count(*) AS BIGINT) AS records, CAST(count_if(up - d >= 2) AS BIGINT) AS late_records, "
    "CAST(max(up - d) AS INTEGER) AS max_lateness_days FROM t GROUP BY 1"
)

FILE_QUALITY_REPORT = _HOURLY + (
    "SELECT stored_name, CAST(count(*) AS BIGINT) AS records, CAST(count_if(reason IS NULL) AS BIGINT) AS valid_records, "
    + ", ".join(f"CAST(count_if(reason = '{n}') AS BIGINT) AS {n.lower()}" for n in _HOURLY_NAMES)
    + " FROM v GROUP BY 1"
)

DAILY_SUMMARY_REFRESH = (
    _validated("daily", p="d") + ", " + _validated("visitor", p="u", with_=False) + ", " + _validated("code_dated", p="c", with_=False)
    + ", t AS (SELECT event_date, sum(used) AS used, sum(returned) AS returned FROM "
    "(SELECT DISTINCT stored_name, line_no, piece, event_date, used, returned FROM dv WHERE reason IS NULL) GROUP BY 1), "
    "u AS (SELECT event_date, count(DISTINCT user_id) AS users FROM uv WHERE reason IS NULL GROUP BY 1), "
    "m AS (SELECT event_date, count(DISTINCT (stored_name, line_no, piece)) AS n FROM cv "
    "WHERE reason IS NULL AND contains(action_code, '01') GROUP BY 1) "
    "SELECT event_date, CAST(coalesce(users, 0) AS BIGINT) AS unique_visitors, CAST(coalesce(used, 0) AS BIGINT) AS total_used, "
    "CAST(coalesce(returned, 0) AS BIGINT) AS total_returned, CAST(coalesce(n, 0) AS BIGINT) AS sequence_records "
    "FROM t FULL JOIN u USING (event_date) FULL JOIN m USING (event_date)"
)

DAILY_TOTAL_REVISIONS = _validated("daily") + (
    ", a AS (SELECT event_date, "
    "CAST(to_timestamp(TRY_CAST(split_part(stored_name, '_', 1) AS BIGINT)) AT TIME ZONE 'UTC' AS DATE) AS as_of, "
    "sum(used) AS used, sum(returned) AS returned FROM v WHERE reason IS NULL GROUP BY 1, 2) "
    "SELECT event_date, as_of, CAST(used AS BIGINT) AS added_used, CAST(returned AS BIGINT) AS added_returned, "
    "CAST(sum(used) OVER w AS BIGINT) AS total_used, CAST(sum(returned) OVER w AS BIGINT) AS total_returned "
    "FROM a WINDOW w AS (PARTITION BY event_date ORDER BY as_of NULLS FIRST)"
)

UPLOAD_OUTCOMES_DAILY = (
    "SELECT CAST(timezone('UTC', uploaded_at) AS DATE) AS upload_date, client_host, "
    "CAST(count(*) AS BIGINT) AS attempts, CAST(count_if(status = 200) AS BIGINT) AS stored, "
    "CAST(count_if(status = 500) AS BIGINT) AS failed, CAST(count_if(status = 400) AS BIGINT) AS empty, "
    "CAST(count_if(status IS NULL OR status NOT IN (200, 400, 500)) AS BIGINT) AS other, "
    "CAST(sum(content_length) AS BIGINT) AS bytes FROM uploads GROUP BY 1, 2"
)

_HOSTS = (
    "hosts AS (SELECT stored_name, arg_min(client_host, upload_id) AS client_host, min(upload_id) AS upload_id, "
    "arg_min(content_length, upload_id) AS content_length FROM uploads "
    "WHERE status = 200 AND stored_name IS NOT NULL GROUP BY 1) "
)

PER_HOST_DAILY_TOTALS = _HOURLY + ", " + _HOSTS + (
    "SELECT h.client_host, v.event_date, CAST(count(*) AS BIGINT) AS records, CAST(sum(used) AS BIGINT) AS total_used, "
    "CAST(sum(returned) AS BIGINT) AS total_returned FROM v LEFT JOIN hosts h USING (stored_name) "
    "WHERE v.reason IS NULL GROUP BY 1, 2"
)

HOST_QUALITY_REPORT = _HOURLY + ", " + _HOSTS + (
    "SELECT h.client_host, CAST(count(DISTINCT v.stored_name) AS BIGINT) AS stored_files, CAST(count(*) AS BIGINT) AS records, "
    "CAST(count_if(reason IS NULL) AS BIGINT) AS valid_records, "
    + ", ".join(f"CAST(count_if(reason = '{n}') AS BIGINT) AS {n.lower()}" for n in _HOURLY_NAMES)
    + " FROM v LEFT JOIN hosts h USING (stored_name) GROUP BY 1"
)

STREAM_UPLOAD_RECONCILIATION = "WITH " + _HOSTS + (
    ", f AS (SELECT stored_name, count(DISTINCT line_no) AS lines FROM action_log GROUP BY 1) "
    "SELECT stored_name, CASE WHEN lines IS NULL THEN 'missing_log' WHEN upload_id IS NULL THEN 'missing_upload' "
    "ELSE 'matched' END AS outcome, upload_id, CAST(coalesce(lines, 0) AS BIGINT) AS lines "
    "FROM hosts FULL JOIN f USING (stored_name)"
)

LOG_INGEST = "WITH " + _HOSTS + (
    ", k AS (SELECT stored_name, line_no, any_value(line) AS line, count(*) AS n FROM action_log GROUP BY 1, 2), "
    "f AS (SELECT stored_name, count(*) AS lines, sum(n) - count(*) AS repeated_rows, "
    "sum(octet_length(encode(line)) + 1) AS file_bytes FROM k GROUP BY 1) "
    "SELECT f.stored_name, TRY_CAST(split_part(f.stored_name, '_', 1) AS BIGINT) AS batch_epoch, "
    "substr(f.stored_name, strpos(f.stored_name, '_') + 1) AS source_name, CAST(lines AS BIGINT) AS lines, "
    "CAST(repeated_rows AS BIGINT) AS repeated_rows, CAST(file_bytes AS BIGINT) AS file_bytes, "
    "h.upload_id, h.content_length FROM f LEFT JOIN hosts h USING (stored_name)"
)

LANDING_MERGE = (
    "SELECT stored_name, line_no, any_value(line) AS line FROM action_log GROUP BY 1, 2"
)

_OWNER = _trim("regexp_replace(split_part(x, ',', 1), '^\\x{FEFF}', '')")

USER_RECORD_ERASURE = (
    f"WITH k AS ({LANDING_MERGE}), "
    "r AS (SELECT *, regexp_extract_all(line, '[^\\r]*\\r|[^\\r]+') AS records FROM k), "
    f"o AS (SELECT *, [x FOR x IN records IF {_OWNER} <> '530617'] AS others FROM r) "
    "SELECT stored_name, line_no, array_to_string(others, '') AS line FROM o WHERE len(others) > 0 OR len(records) = 0"
)

STORED_FILE_COPIES = (
    "WITH k AS (SELECT DISTINCT stored_name, line_no, line FROM action_log), "
    "c AS (SELECT stored_name, list(line_no || ':' || line ORDER BY line_no) AS content, count(*) AS lines "
    "FROM k GROUP BY 1), "
    "g AS (SELECT stored_name, lines, min(stored_name) OVER (PARTITION BY content) AS first_stored_name, "
    "count(*) OVER (PARTITION BY content) AS copies FROM c) "
    "SELECT stored_name, first_stored_name, CAST(copies AS BIGINT) AS copies, CAST(lines AS BIGINT) AS lines "
    "FROM g WHERE copies >= 2"
)

DAILY_HOURLY_TOTAL_GAP = (
    _validated("daily", p="d")
    + ", dd AS (SELECT event_date, sum(used) AS du, sum(returned) AS dr FROM dv WHERE reason IS NULL GROUP BY 1), "
    + _validated("hourly", p="h", with_=False)
    + ", hh AS (SELECT event_date, sum(used) AS hu, sum(returned) AS hr FROM hv WHERE reason IS NULL GROUP BY 1) "
    "SELECT coalesce(dd.event_date, hh.event_date) AS event_date, CAST(coalesce(du, 0) AS BIGINT) AS daily_used, "
    "CAST(coalesce(dr, 0) AS BIGINT) AS daily_returned, CAST(coalesce(hu, 0) AS BIGINT) AS hourly_used, "
    "CAST(coalesce(hr, 0) AS BIGINT) AS hourly_returned, "
    "CAST(coalesce(du, 0) - coalesce(hu, 0) AS BIGINT) AS used_gap, "
    "CAST(coalesce(dr, 0) - coalesce(hr, 0) AS BIGINT) AS returned_gap "
    "FROM dd FULL OUTER JOIN hh ON dd.event_date = hh.event_date"
)

HOURLY_REPORT_EXPORT = _HOURLY_TOTALS + (
    "SELECT concat_ws(chr(9), event_date, event_hour, CAST(total_used AS VARCHAR), CAST(total_returned AS VARCHAR)) "
    "AS text FROM h"
)

STREAM_HOURLY_RESOURCE_TOTALS = HOURLY_RESOURCE_TOTALS
STREAM_SEQUENCE_FILTER = SEQUENCE_FILTER
STREAM_DAILY_UNIQUE_VISITORS = DAILY_UNIQUE_VISITORS
STREAM_LOG_INGEST = LANDING_MERGE
STREAM_HOURLY_QUALITY_COUNTERS = (
    "SELECT CASE WHEN counter_group = 'INPUT' THEN 'RECORDS' ELSE counter END AS counter, value FROM ("
    + HOURLY_RESOURCE_COUNTERS + ")"
)

QUERIES = {
    "hourly_resource_totals": HOURLY_RESOURCE_TOTALS,
    "action_symbol_counts": ACTION_SYMBOL_COUNTS,
    "daily_action_symbol_counts": DAILY_ACTION_SYMBOL_COUNTS,
    "sequence_filter": SEQUENCE_FILTER,
    "daily_sequence_counts": DAILY_SEQUENCE_COUNTS,
    "daily_unique_visitors": DAILY_UNIQUE_VISITORS,
    "daily_resource_totals": DAILY_RESOURCE_TOTALS,
    "resource_cleaning": RESOURCE_CLEANING,
    "hourly_resource_report": HOURLY_RESOURCE_REPORT,
    "sequence_filter_report": SEQUENCE_FILTER_REPORT,
    "sequence_count_report": SEQUENCE_COUNT_REPORT,
    "symbol_count_report": SYMBOL_COUNT_REPORT,
    "cleaning_report": CLEANING_REPORT,
    "action_symbol_counters": ACTION_SYMBOL_COUNTERS,
    "daily_symbol_counters": DAILY_SYMBOL_COUNTERS,
    "sequence_filter_counters": SEQUENCE_FILTER_COUNTERS,
    "daily_sequence_counters": DAILY_SEQUENCE_COUNTERS,
    "visitor_counters": VISITOR_COUNTERS,
    "hourly_resource_counters": HOURLY_RESOURCE_COUNTERS,
    "daily_resource_counters": DAILY_RESOURCE_COUNTERS,
    "cleaning_counters": CLEANING_COUNTERS,
    "quarantine_code": QUARANTINE_CODE,
    "quarantine_code_dated": QUARANTINE_CODE_DATED,
    "quarantine_visitor": QUARANTINE_VISITOR,
    "quarantine_hourly": QUARANTINE_HOURLY,
    "quarantine_daily": QUARANTINE_DAILY,
    "quarantine_clean": QUARANTINE_CLEAN,
    "log_records": LOG_RECORDS,
    "parse_log": PARSE_LOG,
    "action_code_counts": ACTION_CODE_COUNTS,
    "symbol_pair_counts": SYMBOL_PAIR_COUNTS,
    "daily_symbol_share": DAILY_SYMBOL_SHARE,
    "watched_sequence_daily_counts": WATCHED_SEQUENCE_DAILY_COUNTS,
    "watchlist_sequence_filter": WATCHLIST_SEQUENCE_FILTER,
    "hourly_unique_visitors": HOURLY_UNIQUE_VISITORS,
    "daily_top_users_by_usage": DAILY_TOP_USERS_BY_USAGE,
    "user_daily_activity": USER_DAILY_ACTIVITY,
    "daily_dominant_user": DAILY_DOMINANT_USER,
    "daily_new_visitors": DAILY_NEW_VISITORS,
    "cumulative_unique_visitors": CUMULATIVE_UNIQUE_VISITORS,
    "visitor_retention_cohorts": VISITOR_RETENTION_COHORTS,
    "user_sessions": USER_SESSIONS,
    "clean_daily_resource_totals": CLEAN_DAILY_RESOURCE_TOTALS,
    "clean_hourly_resource_totals": CLEAN_HOURLY_RESOURCE_TOTALS,
    "dedup_hourly_resource_totals": DEDUP_HOURLY_RESOURCE_TOTALS,
    "hourly_usage_profile": HOURLY_USAGE_PROFILE,
    "hourly_usage_anomalies": HOURLY_USAGE_ANOMALIES,
    "flag_mismatch_counts": FLAG_MISMATCH_COUNTS,
    "duplicate_records": DUPLICATE_RECORDS,
    "late_records": LATE_RECORDS,
    "file_quality_report": FILE_QUALITY_REPORT,
    "daily_quality_trend": DAILY_QUALITY_TREND,
    "upload_outcomes_daily": UPLOAD_OUTCOMES_DAILY,
    "per_host_daily_totals": PER_HOST_DAILY_TOTALS,
    "log_ingest": LOG_INGEST,
    "landing_merge": LANDING_MERGE,
    "stored_file_copies": STORED_FILE_COPIES,
    "daily_hourly_total_gap": DAILY_HOURLY_TOTAL_GAP,
    "hourly_report_export": HOURLY_REPORT_EXPORT,
    "stream_hourly_resource_totals": STREAM_HOURLY_RESOURCE_TOTALS,
    "stream_sequence_filter": STREAM_SEQUENCE_FILTER,
    "stream_daily_unique_visitors": STREAM_DAILY_UNIQUE_VISITORS,
    "stream_log_ingest": STREAM_LOG_INGEST,
    "stream_hourly_quality_counters": STREAM_HOURLY_QUALITY_COUNTERS,
    "host_quality_report": HOST_QUALITY_REPORT,
    "user_record_erasure": USER_RECORD_ERASURE,
    "daily_summary_refresh": DAILY_SUMMARY_REFRESH,
    "daily_total_revisions": DAILY_TOTAL_REVISIONS,
    "action_transitions": ACTION_TRANSITIONS,
    "user_history_table": USER_HISTORY_TABLE,
    "visitor_profile_upsert": VISITOR_PROFILE_UPSERT,
    "stream_upload_reconciliation": STREAM_UPLOAD_RECONCILIATION,
}
