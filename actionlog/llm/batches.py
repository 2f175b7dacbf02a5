"""Adds computed columns to a DataFrame, a batch of rows at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from actionlog.llm.words import slices


def fresh_name(rows: DataFrame, name: str) -> str:
    """name, with underscores added until no column of rows has it, in upper or lower case."""
    taken = {c.lower() for c in rows.columns}
    while name.lower() in taken:
        name += "_"
    return name


def row_hash(rows: DataFrame) -> Column:
    """A hash of all columns of a row but maps, which have no order."""
    return F.xxhash64(*[c for c, kind in rows.dtypes if "map<" not in kind])


def join_once(rows: DataFrame, found: DataFrame, name: str) -> DataFrame:
    """The rows whose hash is in found, with its value as a column called name.

    found has (row, copies, value): a row_hash, how many rows have it, and what
    belongs to them. Rows that are equal in all columns become one.
    """
    key = fresh_name(rows, "row")
    joined = rows.join(found.select(F.col("row").alias(key), F.col("value").alias(name)), row_hash(rows) == F.col(key))
    repeated = not found.where("copies > 1").isEmpty()
    return (joined.dropDuplicates([key]) if repeated else joined).drop(key)


def annotate(rows: DataFrame, text: str, name: str, schema: str, function: Callable[[pa.Array], list], keep_text: bool = True) -> DataFrame:
    """Adds a struct column computed from a text column, keeping rows and their other columns.

    function gets texts as an Arrow array (about a megabyte of them, or one
    longer text) and returns a list with an array for each field of schema.
    Without keep_text the texts themselves don't travel back from Python.
    """
    fields = T._parse_datatype_string(schema)
    at = rows.columns.index(text)
    kept = [i for i in range(len(rows.columns)) if keep_text or i != at]
    out = T.StructType([*(rows.schema.fields[i] for i in kept), T.StructField(name, fields)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi in slices(batch.column(at)):
                part = batch.slice(lo, hi - lo)
                found = [x if isinstance(x, pa.Array) else pa.array(x) for x in function(part.column(at))]
                added = pa.StructArray.from_arrays(found, names=fields.names)
                yield pa.RecordBatch.from_arrays([*(part.column(i) for i in kept), added], names=[*(part.schema.names[i] for i in kept), name])

    return rows.mapInArrow(run, out)
