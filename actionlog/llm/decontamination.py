"""Finds passages of benchmark items in documents through positional inverted indexes.

About a megabyte of documents is one shard of the index: the postings (positions
in order) of every word. An item window is looked up from its rarest word in the
shard, and the postings of its other words, shifted by their offsets, thin out
the candidates. The windows go to every shard, the documents never move, so
there is no shuffle. Items too large to go to every task at once are searched in
several passes.

write_index() keeps the postings, so that any number of benchmarks can be looked
up in them later, as exact phrases or with words out of place.
contamination() builds the postings of a shard as it reads it, for documents that
are searched once and then go on.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from actionlog.llm.batches import annotate, fresh_name, row_hash
from actionlog.llm.words import ASCII_PUNCTUATION, slices, split_words
from actionlog.session import checkpointed

FOUND = "n_words bigint, n_hit bigint, item_ids array<string>, spans array<struct<begin: int, end: int>>"

#: The packed columns of an index and what they hold.
PACKED = {"first": np.int64, "terms": np.uint64, "sizes": np.uint32, "positions": np.uint32}


@dataclass
class Phrases:
    """Windows of item words: terms holds places in vocabulary, -1 after the end of a short window."""

    vocabulary: np.ndarray
    terms: np.ndarray
    length: np.ndarray
    window: np.ndarray  # with item: the items that hold each window
    item: np.ndarray
    names: list[str | None]


def item_phrases(items: DataFrame, item_id: str, text: str, window: int) -> Phrases:
    """All windows of consecutive words of the items; an item with fewer words is one window.

    The items come to the driver, so there must not be too many; they take
    about 100 bytes for each of their words there and in each task.
    """
    table = items.select(F.col(item_id).cast("string").alias("item"), F.col(text).alias("text")).where("text is not null").toArrow()
    words = split_words(table.column("text").combine_chunks().cast(pa.string()), ASCII_PUNCTUATION, lower=True) if len(table) else split_words(pa.array([], pa.string()))
    vocabulary, term = np.unique(words.hashes, return_inverse=True)
    rows, owner = [], []
    for i in range(len(table)):
        own = term[words.first[i] : words.first[i + 1]]
        if len(own):
            part = np.full((max(len(own) - window + 1, 1), window), -1, np.int64)
            for k in range(min(window, len(own))):
                part[:, k] = own[k : k + len(part)]
            rows.append(part)
            owner.append(np.full(len(part), i))
    every = np.concatenate(rows) if rows else np.zeros((0, window), np.int64)
    terms, which = np.unique(every, axis=0, return_inverse=True)
    return Phrases(vocabulary, terms, (terms >= 0).sum(1), which.reshape(-1), np.concatenate(owner) if owner else np.zeros(0, int), table.column("item").to_pylist())


def occurrences(term: np.ndarray, phrases: Phrases, slack: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """(window, start) of each place in a shard where a window occurs.

    term: for each word of the shard its place in the vocabulary, or -1.
    slack: how many words each word of a window may be away from its place
    (0: exact phrases only); the rarest word stands at its place.
    """
    known = np.flatnonzero(term >= 0)
    postings = known[np.argsort(term[known], kind="stable")]
    sizes = np.bincount(term[known], minlength=len(phrases.vocabulary) + 1)
    begin = np.cumsum(sizes) - sizes
    size = np.where(phrases.terms >= 0, sizes[phrases.terms], len(term) + 1)
    live = np.flatnonzero(size.min(1, initial=len(term) + 1) > 0)
    by_rarity = np.argsort(size[live], axis=1, kind="stable")
    rarest = by_rarity[:, 0] if len(live) else np.zeros(0, int)
    key = phrases.terms[live, rarest]
    n = sizes[key]
    row = np.repeat(np.arange(len(live)), n)
    place = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n) + np.repeat(begin[key], n)
    start = postings[place] - rarest[row]
    fits = (start >= 0) & (start + phrases.length[live[row]] <= len(term))
    row, start = row[fits], start[fits]
    padded = np.concatenate([np.full(slack, -1), term, np.full(slack + 1, -1)])
    for k in range(1, phrases.terms.shape[1]):
        offset = by_rarity[row, k]
        want = phrases.terms[live[row], offset]
        at = np.minimum(start + offset, len(term)) + slack
        same = want < 0
        for d in range(-slack, slack + 1):
            same |= padded[at + d] == want
        row, start = row[same], start[same]
    return live[row], start


def contamination(documents: DataFrame, items: DataFrame, name: str, window: int = 13, slack: int = 0, text: str = "text", item_id: str = "item_id", item_text: str = "text", pass_chars: int = 10_000_000) -> DataFrame:
    """Adds what each document shares with the items, as a struct column called name.

    Words are runs of letters, digits and non-ASCII characters, with A-Z as
    a-z. Fields: n_words; n_hit, words inside an occurrence of a window;
    item_ids, sorted names of the items with an occurrence (null ids have no
    name); spans, the hit stretches as word positions, end exclusive. A null
    or empty text has no words and no hits; repeated items count once.

    A pass over the documents takes about pass_chars characters of items. If
    there are more, each further pass keeps only hashes of rows with finds in
    the shared folder, and the last one adds them to its own.
    """
    passes = max(1, -(-(items.agg(F.sum(F.length(item_text))).first()[0] or 0) // pass_chars))
    part = lambda k: item_phrases(items.where(F.pmod(F.xxhash64(item_text), F.lit(passes)) == k) if passes > 1 else items, item_id, item_text, window)
    if passes == 1:
        return search(documents, part(0), name, text, slack)
    row, more, own = (fresh_name(documents, f"{name}_{x}") for x in ("row", "more", "own"))
    texts = documents.select(row_hash(documents).alias("row"), F.col(text).alias("text"))
    finds = [checkpointed(search(texts, part(k), "found", "text", slack, keep_text=False).where("found.n_hit > 0").dropDuplicates(["row"])) for k in range(1, passes)]
    others = reduce(DataFrame.union, finds).groupBy(F.col("row").alias(row)).agg(F.collect_list("found").alias(more))  # one of each pass at most
    joined = search(documents, part(0), own, text, slack).join(others, row_hash(documents) == F.col(row), "left")
    every = F.concat(F.array(own), F.coalesce(more, F.array().cast(f"array<struct<{FOUND}>>")))
    return joined.select(*documents.columns, merged(every).alias(name))


def merged(found: Column) -> Column:
    """What several searches of the same text found, as one struct."""
    every = lambda field: F.flatten(F.transform(found, lambda x: x[field]))
    hit = F.array_sort(F.array_distinct(F.flatten(F.transform(every("spans"), lambda x: F.sequence(x["begin"], x["end"] - 1)))))
    after = F.transform(hit, lambda x: x + 1)
    spans = F.arrays_zip(F.array_except(hit, after), F.array_except(after, hit)).cast("array<struct<begin: int, end: int>>")
    return F.struct(found[0]["n_words"].alias("n_words"), F.size(hit).cast("bigint").alias("n_hit"), F.array_sort(F.array_distinct(every("item_ids"))).alias("item_ids"), spans.alias("spans"))


def shard_finds(term: np.ndarray, first: np.ndarray, phrases: Phrases, slack: int) -> list:
    """The fields of FOUND for the documents of a shard, whose words begin at first.

    term: for each word of the shard its place in the vocabulary, or -1.
    """
    total = len(term)
    window, start = occurrences(term, phrases, slack)
    owner = np.searchsorted(first, start, "right") - 1
    end = start + phrases.length[window]
    inside = end <= first[owner + 1]
    window, start, end, owner = window[inside], start[inside], end[inside], owner[inside]
    change = np.bincount(start, minlength=total + 1) - np.bincount(end, minlength=total + 1)
    hit = np.cumsum(change)[:total] > 0
    before = np.concatenate([[0], np.cumsum(hit)])
    edges = np.diff(np.concatenate([[0], hit, [0]]).astype(np.int8))
    cut = first[1:-1]  # a stretch ends where its text ends
    cut = np.unique(cut[(cut > 0) & (cut < total)])
    cut = cut[hit[cut - 1] & hit[cut]]
    begins, ends = np.sort(np.concatenate([np.flatnonzero(edges == 1), cut])), np.sort(np.concatenate([np.flatnonzero(edges == -1), cut]))
    of = np.searchsorted(first, begins, "right") - 1
    base = first[of]
    spans = pa.StructArray.from_arrays([pa.array((begins - base).astype(np.int32)), pa.array((ends - base).astype(np.int32))], names=["begin", "end"])
    names: list[set] = [set() for _ in range(len(first) - 1)]
    if len(window):
        order = np.argsort(phrases.window, kind="stable")
        begin = np.searchsorted(phrases.window[order], np.arange(len(phrases.terms) + 1))
        for w, d in np.unique(np.stack([window, owner]), axis=1).T:
            names[d].update(phrases.names[i] for i in phrases.item[order[begin[w] : begin[w + 1]]])
    return [
        np.diff(first), np.diff(before[first]),
        pa.array([sorted(x - {None}) for x in names], pa.list_(pa.string())),
        pa.ListArray.from_arrays(pa.array(np.searchsorted(of, np.arange(len(first))).astype(np.int32)), spans),
    ]


def search(documents: DataFrame, phrases: Phrases, name: str, text: str, slack: int, keep_text: bool = True) -> DataFrame:
    """One pass of contamination()."""

    def find(texts: pa.Array) -> list:
        words = split_words(texts, ASCII_PUNCTUATION, lower=True)
        if not len(phrases.vocabulary):
            return shard_finds(np.full(len(words.hashes), -1), words.first, phrases, slack)
        place = np.searchsorted(phrases.vocabulary, words.hashes)
        place[place == len(phrases.vocabulary)] = 0
        return shard_finds(np.where(phrases.vocabulary[place] == words.hashes, place, -1), words.first, phrases, slack)

    return annotate(documents, text, name, FOUND, find, keep_text)


def write_index(documents: DataFrame, path: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Writes the postings of all words of documents to path and returns the index.

    A row is a shard: a number, the ids of its documents, where the words of each begin,
    its distinct words as hashes in order, and for each how often and where it
    stands. A null text has no words. The index takes about 5 bytes a word.
    """
    kind = documents.schema[doc_id].dataType
    fields = [T.StructField("shard", T.LongType()), T.StructField("ids", T.ArrayType(kind))] + [T.StructField(name, T.BinaryType()) for name in PACKED]

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi in slices(batch.column(1)):
                words = split_words(batch.column(1).slice(lo, hi - lo), ASCII_PUNCTUATION, lower=True)
                order = np.argsort(words.hashes, kind="stable")
                terms, sizes = np.unique(words.hashes, return_counts=True)
                ids = pa.ListArray.from_arrays(pa.array([0, hi - lo], pa.int32()), batch.column(0).slice(lo, hi - lo))
                packed = (x.astype(kind) for x, kind in zip((words.first, terms, sizes, order), PACKED.values(), strict=True))
                number = pa.array([int.from_bytes(os.urandom(8), signed=True)], pa.int64())
                yield pa.RecordBatch.from_arrays([number, ids, *(pa.array([x.tobytes()], pa.binary()) for x in packed)], names=[f.name for f in fields])

    documents.select(doc_id, text).mapInArrow(post, T.StructType(fields)).write.parquet(path)
    return documents.sparkSession.read.schema(T.StructType(fields)).parquet(path)


def search_index(index: DataFrame, items: DataFrame, window: int = 13, slack: int = 0, item_id: str = "item_id", item_text: str = "text", pass_chars: int = 10_000_000) -> DataFrame:
    """(doc_id, found) for every document of an index; found is as in contamination().

    slack: how many words each word of a window may be away from its place.
    Each pass_chars characters of items take a pass over the index.
    """
    passes = max(1, -(-(items.agg(F.sum(F.length(item_text))).first()[0] or 0) // pass_chars))
    place = T._parse_datatype_string("shard bigint, at bigint").fields
    schema = T.StructType([*place, T.StructField("doc_id", index.schema["ids"].dataType.elementType), *T._parse_datatype_string(FOUND).fields])

    def look_up(phrases: Phrases) -> DataFrame:
        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(len(batch)):
                    packed = {name: np.frombuffer(batch.column(name)[i].as_py(), kind) for name, kind in PACKED.items()}
                    _, known, place = np.intersect1d(packed["terms"], phrases.vocabulary, assume_unique=True, return_indices=True)
                    size = packed["sizes"][known].astype(np.int64)
                    end = np.cumsum(packed["sizes"], dtype=np.int64)[known]
                    posted = np.repeat(end - np.cumsum(size), size) + np.arange(size.sum())
                    term = np.full(len(packed["positions"]), -1)
                    term[packed["positions"][posted]] = np.repeat(place, size)
                    n = len(packed["first"]) - 1
                    columns = [np.full(n, batch.column("shard")[i].as_py()), np.arange(n), batch.column("ids").slice(i, 1).flatten(), *shard_finds(term, packed["first"], phrases, slack)]
                    yield pa.RecordBatch.from_arrays([x if isinstance(x, pa.Array) else pa.array(x) for x in columns], names=schema.names)

        return index.mapInArrow(find, schema).select("shard", "at", "doc_id", F.struct(*[f.name for f in schema.fields[3:]]).alias("found"))

    if passes == 1:
        return look_up(item_phrases(items, item_id, item_text, window)).select("doc_id", "found")
    finds = []
    for k in range(passes):
        some = items.where(F.pmod(F.xxhash64(item_text), F.lit(passes)) == k)
        finds.append(checkpointed(look_up(item_phrases(some, item_id, item_text, window)).where("found.n_hit > 0" if k else "true")))
    every = reduce(DataFrame.union, finds).groupBy("shard", "at").agg(F.first("doc_id").alias("doc_id"), F.collect_list("found").alias("found"))
    return every.select("doc_id", merged(F.col("found")).alias("found"))


def is_contaminated(found: str):
    """A document is contaminated when at least one word in twenty is hit."""
    return (F.col(f"{found}.n_hit") > 0) & (20 * F.col(f"{found}.n_hit") >= F.col(f"{found}.n_words"))


def without_contaminated(documents: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that are not contaminated, with their columns as they are."""
    found = fresh_name(documents, "found")
    return contamination(documents, items, found).where(~is_contaminated(found)).drop(found)
