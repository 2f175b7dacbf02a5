"""Nearest neighbours by cosine through multi-index hashing.

A learned rotation turns each vector into a binary code, one bit a dimension.
Codes are cut into 8-bit substrings and each substring has an index. Two codes
within a radius of r bits agree in some substring up to r / substrings bits, so
probing the buckets that near finds every code in the radius. Those vectors are
ranked by their exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from actionlog.session import checkpointed

_BIT_COUNT = np.bitwise_count(np.arange(256, dtype=np.uint8))


@dataclass
class BinaryCodes:
    """center and rotation of unit vectors; radius: bits within which near neighbours lie."""

    center: np.ndarray
    rotation: np.ndarray
    radius: int

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Codes as rows of bytes; lengths of vectors don't matter."""
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        return np.packbits((unit - self.center) @ self.rotation > 0, axis=1)


def learn_codes(vectors: np.ndarray, neighbours: int = 5, share: float = 0.98, rounds: int = 30, seed: int = 7) -> BinaryCodes:
    """Rotates a sample so that its signs lose little (iterative quantisation), and measures the radius.

    share: of the nearest neighbours within the sample, how many the radius takes in.
    """
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    center = unit.mean(0)
    centered = unit - center
    _, axes = np.linalg.eigh(centered.T @ centered)
    turned = centered @ axes
    random = np.random.default_rng(seed)
    turn = np.linalg.qr(random.normal(size=axes.shape))[0]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(np.where(turned @ turn > 0, 1.0, -1.0).T @ turned)
        turn = (left @ right).T
    codes = BinaryCodes(center, axes @ turn, 0)
    code = codes.encode(vectors)
    some = random.permutation(len(unit))[:256]
    near = unit[some] @ unit.T
    near[np.arange(len(some)), some] = -2
    best = np.argsort(-near, axis=1)[:, : min(neighbours, len(unit) - 1)]
    apart = _BIT_COUNT[code[some][:, None] ^ code[best]].sum(2)
    codes.radius = int(np.quantile(apart, share, method="higher")) if apart.size else 8 * code.shape[1]
    return codes


class MultiIndex:
    """An index for each byte of the codes of a block of vectors."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.order = [np.argsort(column, kind="stable") for column in codes.T]
        self.begin = [np.searchsorted(column[order], np.arange(257)) for column, order in zip(codes.T, self.order, strict=True)]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Places of all codes at most radius bits from code."""
        found = np.zeros(len(self.codes), bool)
        values = np.arange(256, dtype=np.uint8)
        for byte, order, begin in zip(code, self.order, self.begin, strict=True):
            for value in np.flatnonzero(_BIT_COUNT[values ^ byte] <= radius // len(code)):
                found[order[begin[value] : begin[value + 1]]] = True
        at = np.flatnonzero(found)
        return at[_BIT_COUNT[self.codes[at] ^ code].sum(1) <= radius]


def cosines(query: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Equal vectors get equal results wherever they stand."""
    return (vectors * query).sum(1) / (np.sqrt((vectors * vectors).sum(1)) * np.sqrt((query * query).sum()))


def usable(rows: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector isn't null or zero and has only finite components."""
    x = F.col(vector)
    return rows.where(x.isNotNull() & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists(x, lambda v: v != 0))


def _packed(rows: DataFrame, size: int, name: str) -> DataFrame:
    """Blocks of at most size rows of (vec_id, vector): name, a number that no other block has, and packed ids and vectors."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def block() -> pa.RecordBatch:
            table = pa.Table.from_batches(held)
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array([x], pa.binary()) for x in (table.column(0).to_numpy().tobytes(), table.column(1).combine_chunks().flatten().to_numpy().tobytes())], names=["ids", "vectors"])

        for batch in batches:
            for k in range(0, len(batch), size):
                held.append(batch.slice(k, size))
                if sum(map(len, held)) >= size:
                    yield block()
        if held:
            yield block()

    return rows.mapInArrow(pack, "ids binary, vectors binary").select(F.monotonically_increasing_id().alias(name), "ids", "vectors")


def nearest(vectors: DataFrame, queries: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", k: int = 5, sample: int = 20_000, block: int = 16_384, exact: bool = False) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query its k nearest vectors other than its own id.

    The score is the cosine in double precision; equal scores go in order of
    id. A vector takes no part if it is null, zero or of another length than
    most, or has a null or non-finite component; a query with fewer than k
    candidates gets all. Where the radius holds fewer than k vectors of a
    block, it is widened. The rotation is learned from at most sample vectors,
    those first by a hash of their id; everything is indexed and searched.

    The radius misses about one neighbour in fifty. With exact it takes in all
    codes, so the result is that of comparing every pair.

    Queries and vectors meet in pairs of blocks, each a task of its own.
    """
    rows = usable(vectors, vector).select(F.col(vec_id).cast("bigint").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector")).where("vec_id is not null")
    asked = usable(queries, vector).select(F.col(vec_id).cast("bigint").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector")).where("vec_id is not null")
    usual = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if usual is None:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    width = usual["n"]
    rows, asked = (x.where(F.size("vector") == width) for x in (rows, asked))
    chosen = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).toArrow()
    codes = learn_codes(chosen.column("vector").combine_chunks().flatten().to_numpy().reshape(-1, width), k)
    if exact:
        codes.radius = 8 * -(-width // 8)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for query_ids, query_vectors, ids, values in zip(*[x.to_pylist() for x in batch.columns], strict=True):
                ids, values = np.frombuffer(ids, np.int64), np.frombuffer(values).reshape(-1, width)
                query_ids, query_vectors = np.frombuffer(query_ids, np.int64), np.frombuffer(query_vectors).reshape(-1, width)
                index, found = MultiIndex(codes.encode(values)), []
                for query_id, query, code in zip(query_ids, query_vectors, codes.encode(query_vectors), strict=True):
                    radius = codes.radius
                    while True:
                        at = index.within(code, radius)
                        near = at[ids[at] != query_id]
                        if len(near) >= k or radius >= 8 * len(code):
                            break
                        radius += len(code)
                    score = cosines(query, values[near])
                    best = np.lexsort((ids[near], -score))[:k]
                    found.append((np.full(len(best), query_id), ids[near][best], score[best]))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found, strict=True)], names=["query_id", "vec_id", "score"])

    bases, questions = (checkpointed(_packed(x, block, name)) for x, name in ((rows, "base"), (asked.dropDuplicates(["vec_id"]), "question")))
    # Each side is dealt to as many bins as it has blocks, and every pair of bins meets.
    size = {"base": max(bases.count(), 1), "question": max(questions.count(), 1)}
    dealt = lambda rows, own, other: rows.select("ids", "vectors", F.pmod(F.xxhash64(own), F.lit(size[own])).alias(own), F.explode(F.sequence(F.lit(0), F.lit(size[other] - 1))).alias(other))
    pairs = dealt(questions, "question", "base").withColumnsRenamed({"ids": "query_ids", "vectors": "query_vectors"}).join(dealt(bases, "base", "question"), ["base", "question"])
    found = pairs.select("query_ids", "query_vectors", "ids", "vectors").mapInArrow(search, "query_id bigint, vec_id bigint, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
