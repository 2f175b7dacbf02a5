"""Audits how filters interact: what each removes, depending on the filters before it.

The sets of filters already applied form a lattice. A document is described by
the filters it fails, so a few counts tell what every edge of the lattice (one
more filter applied to a set) removes. Counting the orders that reach an edge's
lower end and leave its upper end says in how many orders the edge is taken:
that weighs removals for Shapley values without going through the orders. The
steps of any single order are the same edges, read along its path.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from actionlog.llm.batches import annotate
from actionlog.llm.words import split_words, text_bytes
from actionlog.session import checkpointed

#: Every order is reported, and 8 filters have 40,320.
MOST_FILTERS = 8

_CAPITAL = np.isin(np.arange(256), np.arange(ord("A"), ord("Z") + 1))
_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#$%&*|", np.uint8))


def orders_through(n: int) -> dict[tuple[int, int], int]:
    """(state, filter): how many of the n! orders apply filter right after the filters of state, a bit mask."""
    full = (1 << n) - 1
    reaching, leaving = [0] * (full + 1), [0] * (full + 1)
    reaching[0] = leaving[full] = 1
    for state in range(1, full + 1):
        reaching[state] = sum(reaching[state ^ 1 << f] for f in range(n) if state >> f & 1)
    for state in range(full - 1, -1, -1):
        leaving[state] = sum(leaving[state | 1 << f] for f in range(n) if not state >> f & 1)
    return {(state, f): reaching[state] * leaving[state | 1 << f] for state in range(full) for f in range(n) if not state >> f & 1}


def edge_removals(rows: DataFrame, part: str, failures: dict[str, Column], losses: dict[str, Column]) -> DataFrame:
    """What every edge of the lattice removes from every part.

    Columns: part, state, filter (both as numbers), kept, removed, redundant,
    unique_fails, one for each of losses, and shapley. Rows are counted by part
    and failures first, within each task, so the lattice meets at most
    2 ** len(failures) rows of a part.
    """
    n = len(failures)
    failed = sum((F.when(condition, F.lit(1 << i)).otherwise(0) for i, condition in enumerate(failures.values())), F.lit(0))
    counted = rows.groupBy(F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), failed.alias("failed")).agg(
        F.count(F.lit(1)).alias("rows"), *[F.count_if(F.coalesce(lost, F.lit(False))).alias(f"lost{i}") for i, lost in enumerate(losses.values())]
    )
    weights = orders_through(n)
    edge = F.array(*[F.struct(F.lit(s).alias("state"), F.lit(f).alias("filter"), F.lit(1 << f).alias("bit"), F.lit(w).alias("orders")) for (s, f), w in weights.items()])
    at = counted.select("*", F.explode(edge).alias("edge")).select("*", "edge.*")
    fails = F.col("failed").bitwiseAND(F.col("bit")) != 0
    present = F.col("failed").bitwiseAND(F.col("state")) == 0
    total = lambda value, condition: F.sum(F.when(condition, value).otherwise(0)).cast("bigint")
    sums = at.groupBy("part", "state", "filter", "orders").agg(
        total(F.col("rows"), present & ~fails).alias("kept"),
        total(F.col("rows"), present & fails).alias("removed"),
        total(F.col("rows"), ~present & fails).alias("redundant"),
        total(F.col("rows"), F.col("failed") == F.col("bit")).alias("unique_fails"),
        *[total(F.col(f"lost{i}"), present & fails).alias(name) for i, name in enumerate(losses)],
    )
    shapley = F.sum(F.col("removed") * F.col("orders")).over(Window.partitionBy("part", "filter"))
    return sums.select("*", shapley.cast("bigint").alias("shapley")).drop("orders")


def filter_orders(rows: DataFrame, part: str, failures: dict[str, Column], losses: dict[str, Column]) -> DataFrame:
    """Each step of each order of the filters, for each part of the rows.

    failures: by a filter's name (one letter), when a row fails it; losses: by
    a column's name, which removed rows it counts. Null conditions are false
    and a null part is the empty string. Rows count as often as they occur; no
    rows give no result. Columns: part, filter_order (names in order), step
    (from 1), then for the filter of that step kept (rows left after it),
    removed, redundant (failing it, but gone before), unique_fails (failing
    nothing else), one for each of losses, and shapley: its removals summed
    over all orders.
    """
    names = list(failures)
    if not 0 < len(names) <= MOST_FILTERS:
        raise ValueError(f"an audit takes 1 to {MOST_FILTERS} filters, not {len(names)}")
    steps = [
        ("".join(names[f] for f in order), step + 1, sum(1 << f for f in order[:step]), order[step])
        for order in permutations(range(len(names)))
        for step in range(len(names))
    ]
    paths = rows.sparkSession.createDataFrame(steps, "filter_order string, step int, state int, filter int")
    edges = edge_removals(rows, part, failures, losses)
    found = edges.join(F.broadcast(paths), ["state", "filter"])  # at most 8 * 8! rows of paths
    return found.select("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", *losses, "shapley")


def text_faults(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", fewest_words: int = 200) -> DataFrame:
    """Adds the columns A to E to documents and drops the text: true where the text is at fault.

    A: it has fewer than fewest_words words; B: under half of its words are
    distinct; C: over 3 % of its characters are A-Z; D: it holds one of
    #$%&*|; E: a document with a smaller id has the same text. A null text
    counts as empty, and an empty one fails A alone, or A and E. A document
    without id has no smaller one. Other columns called A to E give way.
    """

    def describe(texts: pa.Array) -> list:
        texts = texts.fill_null("")
        words = split_words(texts)
        n = np.diff(words.first)
        distinct = np.array([len(np.unique(words.hashes[lo:hi])) for lo, hi in zip(words.first[:-1], words.first[1:], strict=True)], np.int64)
        data, offsets = text_bytes(texts)
        capitals, symbols = (np.diff(np.append(0, np.cumsum(of[data]))[offsets]) for of in (_CAPITAL, _SYMBOL))
        return [n < fewest_words, 100 * distinct < 50 * n, 100 * capitals > 3 * np.asarray(pc.utf8_length(texts)), symbols > 0]

    digest = F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")), 256))
    others = [c for c in documents.columns if c != text and c not in "ABCDE"]
    rows = documents.select(*others, F.col(doc_id).alias("_id"), digest.alias("_digest"), F.col(text).alias("_text"))
    rows = checkpointed(annotate(rows, "_text", "_found", "A boolean, B boolean, C boolean, D boolean", describe, keep_text=False))
    # The first document of a text is found by id and text together, so that copies of one text don't meet in one task.
    first = rows.groupBy("_digest").agg(F.min("_id").alias("_id")).withColumn("_first", F.lit(True))
    joined = rows.join(first, ["_id", "_digest"], "left")
    return joined.select(*others, "_found.*", (F.col("_first").isNull() & F.col("_id").isNotNull()).alias("E"))
