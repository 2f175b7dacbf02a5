"""The log's text rules as Spark column expressions."""

import itertools

import pytest
from pyspark.sql import functions as F

from actionlog.functions.text import (
    field_count,
    hour_text,
    integer,
    is_valid_hour,
    java_split,
    java_trim,
    trimmed_fields,
    utf16_length,
    without_last_commas,
)


def one(spark, expr, value, schema="x string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("x")).alias("y")).first().y


@pytest.mark.parametrize("value,want", [
    ("\t a \r", "a"), ("\x00x\x1f", "x"), ("   ", ""), ("a b", "a b"), (" a", " a"),
])
def test_trim_drops_characters_up_to_space(spark, value, want):
    assert one(spark, java_trim, value) == want


@pytest.mark.parametrize("value,want", [
    ("a,b,,", ["a", "b"]), (",a", ["", "a"]), ("", [""]), ("a, ", ["a", " "]),
])
def test_split_drops_trailing_empty_fields(spark, value, want):
    assert one(spark, java_split, value) == want


@pytest.mark.parametrize("value,want", [("", 1), (",,,", 0), ("a,,b", 3), ("1,2,3,4,5,6,7,,", 7)])
def test_field_count(spark, value, want):
    assert one(spark, field_count, value) == want


@pytest.mark.parametrize("value,want", [
    ("12", 12), ("+5", 5), ("-0", 0), ("007", 7), ("1.5", None), ("1e3", None), (" 1", None),
    ("9223372036854775807", 9223372036854775807), ("9223372036854775808", None), ("", None),
    ("+", None), ("０１", 1), ("0x10", None), ("1_000", None),
])
def test_integer(spark, value, want):
    assert one(spark, integer, value) == want


def test_int32_range(spark):
    assert one(spark, lambda c: integer(c, 32), "2147483647") == 2147483647
    assert one(spark, lambda c: integer(c, 32), "2147483648") is None
    assert one(spark, lambda c: integer(c, 32), "-2147483648") == -2147483648


@pytest.mark.parametrize("value,want", [("５１３", 513), ("-٣", -3), ("12", 12), ("1.5", None)])
def test_integer_of_unicode_digits(spark, value, want):
    assert one(spark, integer, value) == want


@pytest.mark.parametrize("value,want", [("abcd", 4), ("ab😀", 4), ("7ol😀", 5), ("é", 1)])
def test_utf16_length(spark, value, want):
    assert one(spark, utf16_length, value) == want


@pytest.mark.parametrize("time,ok", [
    ("09:15:00", True), ("+5:zz", True), ("-0:00", True), ("9:00:00", False), ("24:00:00", False),
    (":", False), ("23", True), ("", False), ("ab:00", False),
])
def test_hour(spark, time, ok):
    assert one(spark, lambda c: is_valid_hour(hour_text(c)), time) is ok


def test_fields_trimmed_at_once_equal_those_trimmed_one_by_one(spark):
    texts = ["".join(x) for n in range(6) for x in itertools.product("a, \t", repeat=n)] + [None, "\x00é , \u00a0x\u00a0,\n,b c\r"]
    rows = spark.createDataFrame([(x,) for x in texts], "x string")
    got = rows.select(trimmed_fields(without_last_commas(F.col("x"))), F.transform(java_split(F.col("x")), java_trim)).collect()
    assert len(got) == len(texts) and all(together == single for together, single in got)
