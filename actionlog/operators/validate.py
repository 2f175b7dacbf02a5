"""Record parsing and the six validation rule sets.

The jobs do not share one notion of a valid record.  Each reads the record with
its own checks, in its own order, and names the first failed check after a
data-quality counter.  A rule set (``Profile``) is data: an ordered list of
``(counter, failed)`` pairs evaluated as one ``CASE WHEN`` column.

========== ====== ===========================================================
profile    trims  checks, first failure wins
========== ====== ===========================================================
code       yes    EMPTY_LINES, INVALID_FIELD_COUNT, INVALID_CODE_LENGTH,
                  INVALID_CHAR_CODE
code_dated yes    EMPTY_LINES, INVALID_FIELD_COUNT, MISSING_DATE,
                  INVALID_CODE_LENGTH, INVALID_CHAR_CODE
visitor    yes    EMPTY_LINES, INVALID_FIELD_COUNT, MISSING_DATA
hourly     yes    EMPTY_LINES, INVALID_FIELD_COUNT, MISSING_DATE_TIME,
                  INVALID_TIME_FORMAT, NUMBER_FORMAT_ERROR,
                  INVALID_RESOURCE_VALUE
daily      no     INVALID_FIELD_COUNT, INVALID_NUMBER
clean      no     INVALID_FIELD_COUNT, NUMBER_FORMAT_ERROR,
                  INVALID_RESOURCE_RATIO
========== ====== ===========================================================

Plan shape: the comma split is computed once in a projection, and the parsed
columns plus the verdict leave through ``inline(array(struct(...)))``.  That
generator is a barrier for predicate pushdown, so a later
``where(reject_reason IS NULL)`` filters on the computed verdict instead of
inlining the whole parser into the filter condition a second time.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from actionlog.functions.log_format import FIELDS, STANDARD, LogFormat
from actionlog.functions.text import (
    integer,
    field_count,
    hour_text,
    is_valid_hour,
    java_trim,
    symbol_count,
    trimmed_fields,
    utf16_length,
    without_last_commas,
)

KEY_COLUMNS = ("stored_name", "line_no", "piece")


@dataclass(frozen=True)
class Profile:
    """One job's reading of a record: trimming, typed columns and checks, for any log format."""

    name: str
    trims_record: bool
    checks: tuple[tuple[str, Callable[[LogFormat], Column]], ...]
    typed: tuple[tuple[str, Callable[[LogFormat], Column]], ...] = ()
    group: str = "DATA_QUALITY"

    @property
    def counters(self) -> tuple[str, ...]:
        return tuple(name for name, _ in self.checks)


def _empty(name: str) -> Column:
    return F.col(name) == F.lit("")


_EMPTY = ("EMPTY_LINES", lambda log: F.col("text") == F.lit(""))
_FIELD_COUNT = ("INVALID_FIELD_COUNT", lambda log: F.col("n_fields") != F.lit(len(log.fields)))
_CODE_LENGTH = ("INVALID_CODE_LENGTH", lambda log: F.col("code_units") != F.lit(log.code_length))
_CHAR_CODE = ("INVALID_CHAR_CODE", lambda log: F.col("bad_units") > F.lit(0))
_CODE_TYPED = (
    ("code_units", lambda log: utf16_length(F.col("action_code"))),
    ("bad_units", lambda log: F.lit(log.code_length) - symbol_count(F.col("action_code"), log.symbols)),
)
_USED = ("used", lambda log: integer(F.col("used_text")))

PROFILES: dict[str, Profile] = {
    "code": Profile(
        "code",
        trims_record=True,
        checks=(_EMPTY, _FIELD_COUNT, _CODE_LENGTH, _CHAR_CODE),
        typed=_CODE_TYPED,
    ),
    "code_dated": Profile(
        "code_dated",
        trims_record=True,
        checks=(
            _EMPTY,
            _FIELD_COUNT,
            ("MISSING_DATE", lambda log: _empty("event_date")),
            _CODE_LENGTH,
            _CHAR_CODE,
        ),
        typed=_CODE_TYPED,
    ),
    "visitor": Profile(
        "visitor",
        trims_record=True,
        checks=(
            _EMPTY,
            _FIELD_COUNT,
            ("MISSING_DATA", lambda log: _empty("user_id") | _empty("event_date")),
        ),
    ),
    "hourly": Profile(
        "hourly",
        trims_record=True,
        checks=(
            _EMPTY,
            _FIELD_COUNT,
            ("MISSING_DATE_TIME", lambda log: _empty("event_date") | _empty("event_time")),
            ("INVALID_TIME_FORMAT", lambda log: ~is_valid_hour(F.col("event_hour"))),
            ("NUMBER_FORMAT_ERROR", lambda log: F.col("used").isNull() | F.col("returned").isNull()),
            ("INVALID_RESOURCE_VALUE", lambda log: (F.col("used") < 0) | (F.col("returned") < 0)),
        ),
        typed=(
            ("event_hour", lambda log: hour_text(F.col("event_time"))),
            _USED,
            ("returned", lambda log: integer(F.col("returned_text"))),
        ),
    ),
    "daily": Profile(
        "daily",
        trims_record=False,
        checks=(
            _FIELD_COUNT,
            (
                "INVALID_NUMBER",
                lambda log: F.col("used").isNull() | F.col("returned").isNull(),
            ),
        ),
        typed=(
            ("is_returned", lambda log: F.lower(F.col("flag_text")) == F.lit("true")),
            _USED,
            (
                "returned",
                lambda log: F.when(
                    F.lower(F.col("flag_text")) == F.lit("true"),
                    integer(F.col("returned_text")),
                ).otherwise(F.lit(0).cast("bigint")),
            ),
        ),
    ),
    "clean": Profile(
        "clean",
        trims_record=False,
        checks=(
            _FIELD_COUNT,
            ("NUMBER_FORMAT_ERROR", lambda log: F.col("used").isNull() | F.col("returned").isNull()),
            ("INVALID_RESOURCE_RATIO", lambda log: F.col("used") < F.col("returned")),
        ),
        typed=(
            ("used", lambda log: integer(F.col("used_text"), 32)),
            ("returned", lambda log: integer(F.col("returned_text"), 32)),
        ),
    ),
}

# Records of exactly seven fields after trimming, with typed amounts and flag:
# the reading of the parsed-log table and of the flag consistency check.
SEVEN_FIELDS = Profile(
    "seven_fields",
    trims_record=True,
    checks=(_FIELD_COUNT,),
    typed=(
        _USED,
        ("returned", lambda log: integer(F.col("returned_text"))),
        ("is_returned", lambda log: F.coalesce(F.lower(F.col("flag_text")) == F.lit("true"), F.lit(False))),
    ),
)

# Counter group of a check when it is not DATA_QUALITY.
COUNTER_GROUPS = {"INVALID_NUMBER": "STATS"}


def split_fields(records: DataFrame, trims_record: bool, log_format: LogFormat = STANDARD) -> DataFrame:
    """Split each record into its trimmed fields, keeping the record.

    Adds ``text`` (the record, trimmed when ``trims_record``), ``n_fields`` and
    the text fields ``user_id``, ``event_date``, ``event_time``,
    ``action_code``, ``used_text``, ``flag_text`` and ``returned_text`` (NULL
    when absent).  The split runs once per record.
    """
    text = F.col("record")
    if trims_record:  # most records have visible characters at both ends, which is quick to see
        text = F.when((text >= "!") & (F.substring(text, -1, 1) >= "!"), text).otherwise(java_trim(text))
    keys = [c for c in KEY_COLUMNS if c in records.columns]
    staged = records.select(*keys, "record", text.alias("text"))
    staged = staged.select("*", without_last_commas(F.col("text")).alias("_stripped"))
    staged = staged.select(*keys, "record", "text", trimmed_fields(F.col("_stripped")).alias("_fields"))
    return staged.select(
        *keys,
        "record",
        "text",
        field_count(F.col("text"), F.col("_fields")).alias("n_fields"),
        *[F.get("_fields", F.lit(log_format.fields.index(n))).alias(n) for n in FIELDS],
    )


def verdict(profile: Profile, log_format: LogFormat = STANDARD) -> Column:
    """NULL for an accepted record, else the counter name of its first failure."""
    out = None
    for name, failed in profile.checks:
        cond = F.coalesce(failed(log_format), F.lit(False))
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out.otherwise(F.lit(None).cast("string"))


def validate(
    records: DataFrame, profile: str | Profile, keep: tuple[str, ...] | None = None, log_format: LogFormat = STANDARD
) -> DataFrame:
    """Label every record with the first check it fails under ``profile``.

    Output: the record keys, ``record`` (untouched), ``text``, ``n_fields``,
    the trimmed text fields, the profile's typed columns and
    ``reject_reason`` (NULL when accepted).  No row is dropped.  ``keep``
    narrows the output to the listed columns (plus ``reject_reason``).
    """
    prof = PROFILES[profile] if isinstance(profile, str) else profile
    parsed = split_fields(records, prof.trims_record, log_format)
    typed = parsed.select(*parsed.columns, *[mk(log_format).alias(n) for n, mk in prof.typed])
    labelled = typed.select(*typed.columns, verdict(prof, log_format).alias("reject_reason"))
    keys = [c for c in KEY_COLUMNS if c in labelled.columns]
    rest = [c for c in labelled.columns if c not in keys]
    if keep is not None:
        keys = [c for c in keys if c in keep]
        rest = [c for c in rest if c in keep or c == "reject_reason"]
    return labelled.select(*keys, F.inline(F.array(F.struct(*rest))))


def verdicts(records: DataFrame, profiles: tuple[str, ...], log_format: LogFormat = STANDARD) -> DataFrame:
    """Judge every record by several rule sets at once, with one comma split.

    Adds to the columns of ``split_fields`` a struct for each rule set, named
    like it, of its typed columns and ``reject_reason``.  Rule sets that leave
    the record untrimmed differ in nothing but the number of fields: white
    space after the last comma is a field to them.

    Typed columns that rule sets have in common are computed once.  That also
    keeps the generated code below 8,000 bytes; the JVM interprets longer methods.
    """
    rows = split_fields(records, True, log_format)
    untrimmed = F.when(F.col("text") == F.col("record"), F.col("n_fields")).otherwise(field_count(F.col("record")))
    rows = rows.select("*", F.col("n_fields").alias("_trimmed"), untrimmed.alias("_untrimmed"))
    others = [c for c in rows.columns if c not in ("n_fields", "_trimmed", "_untrimmed")]
    makers = dict.fromkeys(mk for name in profiles for _, mk in PROFILES[name].typed)
    typed_as = {mk: f"_typed{i}" for i, mk in enumerate(makers)}
    rows = rows.select("*", *[mk(log_format).alias(name) for mk, name in typed_as.items()])
    shared = ["_trimmed", "_untrimmed", *typed_as.values()]
    for name in profiles:
        prof = PROFILES[name]
        fields = F.col("_trimmed" if prof.trims_record else "_untrimmed").alias("n_fields")
        typed = rows.select(*others, *shared, fields, *[F.col(typed_as[mk]).alias(n) for n, mk in prof.typed])
        judged = F.struct(*[n for n, _ in prof.typed], verdict(prof, log_format).alias("reject_reason"))
        others.append(name)
        rows = typed.select(*others[:-1], *shared, judged.alias(name))
    return rows.select(F.inline(F.array(F.struct(*others))))
