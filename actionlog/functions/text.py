"""Text rules of the log format, expressed as built-in Spark column expressions.

The log is plain text, seven comma-separated fields per record, no quoting.  Its
jobs read it with rules that differ from Spark's own string functions in small
ways, so each rule is spelled out here once:

* trimming drops every character up to U+0020 at both ends (Spark's ``trim``
  only drops spaces);
* splitting at commas drops trailing empty fields (Spark keeps them);
* lengths are counted in UTF-16 code units (Spark counts code points);
* an integer is an optional sign and Unicode decimal digits within the target range,
  nothing else (Spark's cast also accepts padding and some control bytes).

All functions return ``Column`` objects and stay inside whole-stage codegen.
"""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000..U+0020: the set that record and field trimming removes.
TRIM_CHARS = "".join(chr(c) for c in range(0x21))
# Such characters at either end of a field; each run of them is looked at once.
_FIELD_PADDING = r"(?<![\x00-\x20])[\x00-\x20]++(?=,|\z)|(?<=,)[\x00-\x20]++|\A[\x00-\x20]++"


def _non_ascii_decimal_digits() -> tuple[str, str]:
    """Every non-ASCII Unicode decimal digit and its ASCII value, by rule.

    Derived from the Unicode database (general category Nd), so the table is
    never written out by hand.
    """
    src, dst = [], []
    for cp in range(0x80, sys.maxunicode + 1):
        ch = chr(cp)
        if unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(unicodedata.digit(ch)))
    return "".join(src), "".join(dst)


_WIDE_DIGITS, _ASCII_DIGITS = _non_ascii_decimal_digits()


def strip_bom(line: Column, line_no: Column) -> Column:
    """Drop a leading U+FEFF from the first line of a file only."""
    return F.when(
        (line_no == F.lit(1)) & line.startswith("\ufeff"), F.substr(line, F.lit(2))
    ).otherwise(line)


def java_trim(c: Column) -> Column:
    """Drop leading and trailing characters up to U+0020 (tabs, CR, NUL...)."""
    return F.btrim(c, F.lit(TRIM_CHARS))


def without_last_commas(c: Column) -> Column:
    """The text without the commas at its end, which few texts have."""
    return F.when(c.endswith(","), F.rtrim(c, F.lit(","))).otherwise(c)


def java_split(c: Column) -> Column:
    """Split at every comma, no quoting, trailing empty fields dropped.

    An empty text gives one empty field, as does a text of commas only; the
    latter differs from a zero count only in ``field_count``.
    """
    return F.split(without_last_commas(c), ",", -1)


def trimmed_fields(stripped: Column) -> Column:
    """The fields that ``java_split`` yields, each trimmed, of a text ``without_last_commas``.

    All fields are trimmed in one go, and only where the text has something to trim.
    """
    padded = stripped.rlike("[\\x00-\\x20]")
    return F.split(F.when(padded, F.regexp_replace(stripped, _FIELD_PADDING, "")).otherwise(stripped), ",", -1)


def field_count(c: Column, fields: Column | None = None, empty_is_zero: bool = False) -> Column:
    """Number of fields ``java_split`` yields, exactly.

    A text of commas only has no field at all.  An empty text has one field,
    or none when ``empty_is_zero`` (the convention of the parsed-log table).
    Pass the already split ``fields`` to avoid splitting twice.
    """
    if fields is None:
        fields = java_split(c)
    empty = F.lit(0) if empty_is_zero else F.lit(1)
    return (
        F.when(c == F.lit(""), empty)
        .when(c.rlike("\\A,+\\z"), F.lit(0))
        .otherwise(F.size(fields))
    )


def field(fields: Column, i: int) -> Column:
    """Field ``i`` (0-based), trimmed; NULL when the record is shorter."""
    return java_trim(F.get(fields, i))


def utf16_length(c: Column) -> Column:
    """Length in UTF-16 code units: supplementary characters count twice.

    Pure ASCII text (the common case) skips the regular expression.
    """
    n = F.length(c)
    return F.when(F.octet_length(c) == n, n).otherwise(
        n + F.regexp_count(c, F.lit("[\\x{10000}-\\x{10FFFF}]"))
    )


def symbol_count(c: Column, symbols: str) -> Column:
    """How many characters of ``c`` are among ``symbols``; case counts."""
    return F.length(c) - F.length(F.translate(c, symbols, ""))


def integer(c: Column, bits: int = 64) -> Column:
    """Optional sign and decimal digits within ``bits`` (32 or 64), else NULL.

    Full-width and other Unicode decimal digits read as their value, the way
    the JVM's integer parsers read them; only texts that the cast doesn't read are translated.
    """
    kind = "bigint" if bits == 64 else "int"
    return F.when(
        c.rlike("^[+-]?\\p{Nd}+\\z"), F.coalesce(c.try_cast(kind), F.translate(c, _WIDE_DIGITS, _ASCII_DIGITS).try_cast(kind))
    )


def hour_text(time: Column) -> Column:
    """The time's text before its first colon (all of it when there is none)."""
    return F.substring_index(time, ":", 1)


def is_valid_hour(hour: Column) -> Column:
    """Two characters that read as an integer 0-23; a sign is allowed (+5, -0)."""
    value = integer(hour, 32)
    return F.coalesce((utf16_length(hour) == 2) & value.between(0, 23), F.lit(False))
