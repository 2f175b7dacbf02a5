"""Removes passages of many words that already stand earlier in the collection.

Every document is cut into blocks of words that don't overlap, and every rolling
window of a block's length, in all documents, probes the blocks. A repeat of
2 * block words or more holds a whole block of its other copy, so it can't lack
such an anchor. Only windows around anchors are then followed to their full
length, and each that isn't the first of its wording marks its words.

Hashes travel in packed arrays, one row for each task's slice and bucket, and
their rows are dealt to buckets by hash. Equal windows within a slice find each
other there, and one of them speaks for all in the bucket. So a passage that
stands in a third of all documents takes no more room there than one hash for
each slice and window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from actionlog.llm.batches import fresh_name
from actionlog.llm.words import full_runs, mixed, ngrams, slices, split_words

_PACKED = "bucket int, keys binary, words binary, docs binary, versions binary, first binary"
_LAST = (1 << 63) - 1


def _planes(values: np.ndarray) -> bytes:
    """The bytes of numbers, all first bytes before all second ones, which compress well."""
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def _numbers(planes: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.frombuffer(planes, np.uint8).reshape(size, -1).T.copy().view(kind).reshape(-1)


def settle(hashes: np.ndarray, doc: np.ndarray, position: np.ndarray, block: int) -> tuple[np.ndarray, np.ndarray]:
    """(open, settled) hashes of a slice, as indices: what the buckets still have to compare, and what is marked already.

    block 0: of equal hashes the earliest stays open, and the others repeat it.
    Otherwise: equal hashes are all anchors; one of them stays open, at the
    begin of a block if any is.
    """
    order = np.argsort(hashes, kind="stable")
    same = np.diff(hashes[order]) == 0
    copies = order[np.append(same, False) | np.insert(same, 0, False)] if len(order) else order
    own, of, at = hashes[copies], doc[copies], position[copies]
    rank = np.lexsort((at, of, at % block != 0, own) if block else (at, of, own))
    copies, own, of, at = copies[rank], own[rank], of[rank], at[rank]
    leads = np.diff(own, prepend=own[:1] ^ np.uint64(1)) != 0
    lead = np.flatnonzero(leads)[np.cumsum(leads) - 1]
    still = np.ones(len(hashes), bool)
    still[copies[~leads]] = False
    return np.flatnonzero(still), copies if block else copies[(of != of[lead]) | (at != at[lead])]


def in_order(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(order, begin): the order of rows by their keys, and where in it each group of equal keys begins."""
    order = np.lexsort(keys[::-1])
    new = np.ones(len(order), bool)
    new[1:] = np.logical_or.reduce([np.diff(x[order]) != 0 for x in keys])
    return order, np.flatnonzero(new)


def ranks(*keys: np.ndarray) -> np.ndarray:
    """Numbers that sort like the keys and are equal where all keys are."""
    order, begin = in_order(*keys)
    rank = np.empty(len(order), np.int64)
    rank[order] = np.repeat(np.arange(len(begin)), np.diff(np.append(begin, len(order))))
    return rank


def pack(hashes: np.ndarray, word: np.ndarray, docs: np.ndarray, versions: np.ndarray, first: np.ndarray, buckets: int, kind: type, block: int) -> Iterator[tuple]:
    """Rows of _PACKED for hashes that begin at word of texts (docs, versions), whose words begin at first.

    Settled hashes have no keys and go to buckets of their own, from number buckets on.
    """
    text = np.searchsorted(first, word, "right") - 1

    def row(bucket: int, keys: bytes | None, own: np.ndarray) -> tuple:
        used = np.unique(text[own])
        return bucket, keys, _planes(word[own].astype(np.uint32)), _planes(docs[used]), _planes(versions[used]), _planes(first[used].astype(np.uint32))

    open_, settled = settle(hashes, ranks(docs, versions)[text], word - first[text], block)
    if len(settled):
        yield row(buckets + int((hashes.sum() + np.uint64(word[-1])) % np.uint64(buckets)), None, np.sort(settled))
    bucket = ((hashes[open_] >> np.uint64(40)) % np.uint64(buckets)).astype(np.int32)
    key = hashes[open_].astype(kind)
    order = np.lexsort((key, bucket))
    names, begin = np.unique(bucket[order], return_index=True)
    for b, lo, hi in zip(names.tolist(), begin, np.append(begin, len(order))[1:], strict=True):
        yield row(b, _planes(key[order[lo:hi]]), open_[order[lo:hi]])


def unpack(table: pa.Table, kind: type) -> tuple[np.ndarray | None, np.ndarray, np.ndarray, np.ndarray]:
    """(key, document, version, position in it) of all hashes in the rows of a bucket; no keys if they are settled."""
    parts = []
    for row in table.select(["keys", "words", "docs", "versions", "first"]).to_pylist():
        word, first = _numbers(row["words"], np.uint32), _numbers(row["first"], np.uint32)
        at = np.searchsorted(first, word, "right") - 1
        parts.append((_numbers(row["keys"] or b"", kind), _numbers(row["docs"], np.int64)[at], _numbers(row["versions"], np.int64)[at], word - first[at]))
    key, doc, version, position = (np.concatenate(x) for x in zip(*parts, strict=True))
    return key if len(key) else None, doc, version, position


_PLACES = "bin int, docs binary, versions binary, places binary"


def places(doc: np.ndarray, version: np.ndarray, position: np.ndarray, bins: int) -> pa.Table:
    """Rows of _PLACES: positions in documents, packed for the bin of each document."""
    bin_ = (mixed(doc.view(np.uint64) ^ version.view(np.uint64)) % np.uint64(bins)).astype(np.int32)
    order = np.lexsort((position, version, doc, bin_))
    names, begin = np.unique(bin_[order], return_index=True)
    parts = [order[lo:hi] for lo, hi in zip(begin, np.append(begin, len(order))[1:], strict=True)]
    return pa.table({
        "bin": names, "docs": pa.array([_planes(doc[x]) for x in parts], pa.binary()), "versions": pa.array([_planes(version[x]) for x in parts], pa.binary()),
        "places": pa.array([_planes(position[x].astype(np.uint32)) for x in parts], pa.binary()),
    })


def by_document(table: pa.Table) -> pa.Table:
    """One row for each version of a document in a bin, with its positions."""
    kinds = {"docs": np.int64, "versions": np.int64, "places": np.uint32}
    doc, version, position = (np.concatenate([_numbers(x, kind) for x in table.column(name).to_pylist()]) for name, kind in kinds.items())
    order, begin = in_order(doc, version)
    ends = np.append(begin, len(doc))[1:]
    return pa.table({
        "doc": doc[order[begin]], "version": version[order[begin]],
        "places": pa.array([np.sort(position[order[a:b]]).tobytes() for a, b in zip(begin, ends, strict=True)], pa.binary()),
    })


def _positions(packed: bytes | None) -> np.ndarray:
    return np.frombuffer(packed or b"", np.uint32).astype(np.int64)


def _runs(texts: DataFrame, doc: str, version: str, text: str, length: int, buckets: int, kind: type, around: int = 0, anchors: str = "") -> DataFrame:
    """Packed hashes of runs of length words: all of them, or those with an anchor in their first around + 1 words."""
    of_doc, of_version, of_text, of_anchors = (texts.columns.index(x) if x else -1 for x in (doc, version, text, anchors))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [x.split()[0] for x in _PACKED.split(",")]
        for batch in batches:
            for lo, hi in slices(batch.column(of_text), 8 << 20):
                part = batch.slice(lo, hi - lo)
                parts = [split_words(part.column(of_text).slice(a, b - a)) for a, b in slices(part.column(of_text))]
                first = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(x.first) for x in parts]))])
                word = np.concatenate([x.hashes for x in parts])
                del parts
                inside = full_runs(first, length, len(word))
                if around:
                    hit = np.zeros(len(word) + around + 1, bool)
                    for i, found in enumerate(part.column(of_anchors).to_pylist()):
                        hit[first[i] + _positions(found)] = True
                    total = np.concatenate([[0], np.cumsum(hit)])
                    inside &= total[around + 1 :][: len(inside)] > total[: len(inside)]
                at = np.flatnonzero(inside)
                docs, versions = (part.column(x).to_numpy(zero_copy_only=False).astype(np.int64) for x in (of_doc, of_version))
                if not len(at):
                    continue
                for row in pack(ngrams(word, length)[at], at, docs, versions, first[:-1], buckets, kind, 0 if around else length):
                    yield pa.RecordBatch.from_arrays([pa.array(row[:1], pa.int32())] + [pa.array([x], pa.binary()) for x in row[1:]], names=names)

    return texts.mapInArrow(run, _PACKED)


def repeated_passages(documents: DataFrame, name: str, doc_id: str = "doc_id", text: str = "text", length: int = 20, task_words: int = 5_000_000) -> DataFrame:
    """Adds what an earlier passage repeats, as a struct column called name.

    Words are parted by ASCII white space and compared as they are. A window of
    length words repeats when the same words also start earlier: in a document
    with a smaller id, or before it in its own. Each word in such a window is
    removed. Fields: n_words, n_removed, and text without the removed words
    and the space after each. A null text stays null and has no words. Null
    ids come after all others. Texts that share an id, or have none, are
    versions in order of their hash, and a later one repeats an earlier one.
    Rows equal in id and text count as one place, so neither repeats the other.
    """
    block = length // 2
    doc = fresh_name(documents, "doc")
    documents = documents.withColumn(doc, F.coalesce(F.col(doc_id).cast("bigint"), F.lit(_LAST)))
    version = fresh_name(documents, "version")
    shared_ids = not documents.groupBy(doc).count().where("count > 1").isEmpty()
    # hashes don't compress, so they only travel where ids alone don't tell texts apart
    documents = documents.withColumn(version, F.xxhash64(text) if shared_ids else F.lit(0).cast("bigint"))
    size = documents.agg(F.sum(F.length(text))).first()[0] or 0
    buckets = max(12, -(-size // (6 * task_words)))

    def anchors(table: pa.Table) -> pa.Table:
        key, doc, version, position = unpack(table, np.uint32)
        if key is None:
            return places(doc, version, position, buckets)
        order = np.argsort(key, kind="stable")
        begin = np.flatnonzero(np.diff(key[order], prepend=key[order[0]] ^ 1) != 0)
        size = np.diff(np.append(begin, len(key)))
        blocks = np.add.reduceat((position[order] % block == 0).astype(np.int64), begin)
        hit = order[np.repeat((size > 1) & (blocks > 0), size)]
        return places(doc[hit], version[hit], position[hit], buckets)

    def later(table: pa.Table) -> pa.Table:
        key, doc, version, position = unpack(table, np.uint64)
        if key is None:
            return places(doc, version, position, buckets)
        order = np.lexsort((position, version, doc, key))
        key, doc, version, position = key[order], doc[order], version[order], position[order]
        begin = np.flatnonzero(np.diff(key, prepend=key[0] ^ np.uint64(1)) != 0)
        size = np.diff(np.append(begin, len(key)))
        again = np.logical_or.reduce([x != np.repeat(x[begin], size) for x in (doc, version, position)])
        return places(doc[again], version[again], position[again], buckets)

    other, other_version, marks = (fresh_name(documents, x) for x in ("other", "other_version", "places"))

    def beside(rows: DataFrame, how: str) -> DataFrame:
        """The documents with their places. Both joins deal out the same columns, so Spark moves the texts once."""
        gathered = rows.groupBy("bin").applyInArrow(by_document, "doc bigint, version bigint, places binary").select(F.col("doc").alias(other), F.col("version").alias(other_version), F.col("places").alias(marks))
        return documents.join(gathered.hint("shuffle_hash"), (F.col(doc) == F.col(other)) & (F.col(version) == F.col(other_version)), how)

    texts = documents.select(F.col(doc).alias("doc"), F.col(version).alias("version"), F.col(text).alias("text"))
    found = _runs(texts, "doc", "version", "text", block, buckets, np.uint32).groupBy("bucket").applyInArrow(anchors, _PLACES)
    near = _runs(beside(found, "inner"), doc, version, text, length, buckets, np.uint64, length - block, marks)
    repeats = near.groupBy("bucket").applyInArrow(later, _PLACES)
    return cut_out(beside(repeats, "left"), text, marks, name, length).drop(doc, version, other, other_version, marks)


def cut_out(documents: DataFrame, text: str, starts: str, name: str, length: int) -> DataFrame:
    """Removes the length words that begin at each place in starts from the text."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, of = batch.schema.get_field_index(text), batch.schema.get_field_index(starts)
            for lo, hi in slices(batch.column(at)):
                part = batch.slice(lo, hi - lo)
                texts, found = part.column(at), part.column(of).to_pylist()
                words = split_words(texts)
                change = np.zeros(len(words.hashes) + length + 1, np.int64)
                for i, x in enumerate(found):
                    if x:
                        start = words.first[i] + np.unique(_positions(x))
                        change[start] += 1
                        change[start + length] -= 1
                removed = np.cumsum(change)[: len(words.hashes)] > 0
                count = np.concatenate([[0], np.cumsum(removed)])[words.first]
                kept = texts.to_pylist()
                for i in np.flatnonzero(np.diff(count)):
                    own = slice(words.first[i], words.first[i + 1])
                    kept[i] = _without(words.data, words.start[own], words.end[own], removed[own])
                added = pa.StructArray.from_arrays([pa.array(np.diff(words.first)), pa.array(np.diff(count)), pa.array(kept, pa.string())], names=["n_words", "n_removed", "text"])
                yield pa.RecordBatch.from_arrays([*part.columns, added], names=[*part.schema.names, name])

    schema = documents.withColumn(name, F.lit(None).cast("struct<n_words: bigint, n_removed: bigint, text: string>")).schema
    return documents.mapInArrow(cut, schema)


def _without(data: np.ndarray, start: np.ndarray, end: np.ndarray, removed: np.ndarray) -> str:
    """The text of words that aren't removed, each with the white space that follows it."""
    edges = np.flatnonzero(np.diff(np.concatenate([[True], removed, [True]])))
    pieces = []
    for a, b in edges.reshape(-1, 2):
        pieces.append(data[start[a] : start[b] if b < len(start) else end[b - 1]].tobytes())
    return b"".join(pieces).decode().rstrip(" \t\n\x0b\x0c\r")


def single_spaced(text: str) -> Column:
    """Words of a text with one space between them."""
    return F.trim(F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+", " "))


def without_repeats(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with repeated passages cut out; those of which nothing is left go."""
    found = fresh_name(documents, "found")
    marked = repeated_passages(documents, found, doc_id, text)
    kept = marked.where(f"{found}.n_removed = 0 or {found}.n_removed < {found}.n_words")
    return kept.withColumn(text, F.col(f"{found}.text")).drop(found)
