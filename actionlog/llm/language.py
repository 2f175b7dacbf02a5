"""Language identification with n-gram filters that hold a bit for each language.

One table of bit masks is a Bloom filter for every language at once: each
n-gram sets the bits of its languages in a few slots, and the AND of those
slots tells in one look-up which languages have the n-gram. The share of a
text's n-grams that each language claims, less what its filter claims by
chance, decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from actionlog.llm.batches import annotate, fresh_name
from actionlog.llm.words import LOWER, mixed, slices, text_bytes
from actionlog.session import checkpointed

UNKNOWN = "und"

#: Bytes of n-grams: letters as they are (A-Z as a-z), all else as a space.
_LETTERS = np.where((LOWER >= ord("a")) & (LOWER <= ord("z")) | (np.arange(256) >= 0x80), LOWER, 0x20).astype(np.uint64)
_LENGTHS = (3, 5)


def letter_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(n-gram, text) for the runs of 3 and 5 bytes of letters and single spaces.

    Every text gets a space at either end; runs that cross into another text
    or hold two spaces in a row are left out.
    """
    data, offsets = text_bytes(texts)
    size = np.diff(offsets) + 2
    begin = np.cumsum(size) - size
    owner = np.repeat(np.arange(len(size)), size)
    code = np.full(len(owner), 0x20, np.uint64)
    inner = np.ones(len(owner), bool)
    inner[begin] = inner[begin + size - 1] = False
    code[inner] = _LETTERS[data]
    kept = np.ones(len(code), bool)
    kept[1:] = (code[1:] != 0x20) | (code[:-1] != 0x20) | (owner[1:] != owner[:-1])
    code, owner = code[kept], owner[kept]
    grams, owners = [], []
    for n in _LENGTHS:
        if len(code) >= n:
            gram = np.full(len(code) - n + 1, n, np.uint64)
            for k in range(n):
                gram = (gram << np.uint64(8)) | code[k : len(code) - n + 1 + k]
            whole = owner[: len(gram)] == owner[n - 1 :]
            grams.append(gram[whole])
            owners.append(owner[: len(gram)][whole])
    return (np.concatenate(grams), np.concatenate(owners)) if grams else (np.zeros(0, np.uint64), np.zeros(0, int))


@dataclass
class LanguageFilters:
    """languages: by bit; slots: bit masks, one row a slot and one column for each 64 languages; chance: false positive rate of each language."""

    languages: list[str]
    slots: np.ndarray
    chance: np.ndarray
    hashes: int
    commonest: int

    def lookup(self, gram: np.ndarray) -> np.ndarray:
        """Bit masks of the languages that have each n-gram."""
        x = mixed(gram)
        size = np.uint64(len(self.slots) - 1)
        found = self.slots[x & size]
        for k in range(1, self.hashes):
            found = found & self.slots[(x >> np.uint64(21 * k)) & size]
        return found


def ngram_counts(labelled: DataFrame, text: str, label: str) -> DataFrame:
    """How often each language has each n-gram: label, gram, n; summed within each task first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list] = {}

        def summed(parts: list) -> tuple[np.ndarray, np.ndarray]:
            gram, at = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
            return gram, np.bincount(at, np.concatenate([n for _, n in parts]), len(gram)).astype(np.int64)

        def rows(name: str) -> pa.RecordBatch:
            gram, n = summed(held.pop(name))
            return pa.RecordBatch.from_arrays([pa.array([name] * len(gram), pa.string()), pa.array(gram.view(np.int64)), pa.array(n)], names=["label", "gram", "n"])

        for batch in batches:
            for lo, hi in slices(batch.column(0)):
                names = batch.column(1).slice(lo, hi - lo).dictionary_encode()
                gram, owner = letter_ngrams(batch.column(0).slice(lo, hi - lo))
                of = np.asarray(names.indices)[owner]
                for k, name in enumerate(names.dictionary.to_pylist()):
                    own, n = np.unique(gram[of == k], return_counts=True)
                    parts = held.setdefault(name, [])
                    parts.append((own, n))
                    if len(parts) >= 16:
                        held[name] = [summed(parts)]
                        if len(held[name][0][0]) > 1 << 20:
                            yield rows(name)
        for name in list(held):
            yield rows(name)

    known = labelled.select(F.col(text).alias("text"), F.col(label).cast("string").alias("label")).where("text is not null and label is not null")
    return known.mapInArrow(count, "label string, gram bigint, n bigint").groupBy("label", "gram").agg(F.sum("n").alias("n"))


def learn_filters(labelled: DataFrame, text: str = "text", label: str = "lang", least_share: float = 2e-5, of_highest: float = 0.2, hashes: int = 3) -> LanguageFilters:
    """Builds the filters from all labelled rows; rows without text or label teach nothing.

    A language has an n-gram when the n-gram makes up at least least_share of
    the language's n-grams, and of_highest of its share in any other language.
    So a language has 2 / least_share n-grams at most, which bounds what
    comes to the driver.
    """
    counts = checkpointed(ngram_counts(labelled, text, label))
    total = counts.groupBy("label").agg(F.sum("n").alias("total"))
    totals = {r["label"]: r["total"] for r in total.collect()}
    languages = sorted(totals)
    if not languages:
        return LanguageFilters([], np.zeros((2, 1), np.uint64), np.zeros(0), hashes, 0)
    size = F.create_map(*[F.lit(x) for pair in totals.items() for x in pair])
    share = counts.withColumn("share", F.col("n") / size[F.col("label")]).where(F.col("share") >= least_share)
    owners = share.groupBy("gram").agg(F.collect_list(F.struct("share", "label")).alias("of"), F.max("share").alias("top"))
    kept = owners.select("gram", F.transform(F.filter("of", lambda x: x["share"] >= of_highest * F.col("top")), lambda x: x["label"]).alias("of")).toArrow()
    gram = kept.column("gram").to_numpy().view(np.uint64)
    lists = kept.column("of").combine_chunks()
    bit = np.searchsorted(languages, np.asarray(lists.flatten().to_pylist(), dtype=str)) if len(gram) else np.zeros(0, int)
    gram = np.repeat(gram, np.asarray(pc.list_value_length(lists)))
    size = 1 << max(10, int(np.ceil(np.log2(8 * max(len(gram), 1)))))
    slots = np.zeros((min(size, 1 << 21), -(-len(languages) // 64)), np.uint64)
    x = mixed(gram)
    for k in range(hashes):
        np.bitwise_or.at(slots, ((x >> np.uint64(21 * k)) & np.uint64(len(slots) - 1), bit // 64), np.uint64(1) << (bit % 64).astype(np.uint64))
    fill = np.array([((slots[:, i // 64] >> np.uint64(i % 64)) & np.uint64(1)).mean() for i in range(len(languages))])
    return LanguageFilters(languages, slots, fill**hashes, hashes, max(range(len(languages)), key=lambda i: totals[languages[i]]))


def identify(documents: DataFrame, filters: LanguageFilters, name: str, text: str = "text") -> DataFrame:
    """Adds the struct column name with fields lang and score (0 to 1).

    The score is the share of the text's n-grams that the language claims
    beyond chance. A text that is null, empty or without letters is "und" with
    score 0; one of whose n-grams no language knows any gets the language with
    the most training text, with score 0. Equal shares go to the first
    language in order of name.
    """

    def decide(texts: pa.Array) -> list:
        texts = texts.fill_null("")
        letters = np.asarray(pc.match_substring_regex(texts, r"\p{L}"), dtype=bool)
        if not filters.languages:
            return [pa.array([UNKNOWN] * len(texts)), np.zeros(len(texts))]
        gram, owner = letter_ngrams(texts)
        found = filters.lookup(gram)
        n = np.maximum(np.bincount(owner, minlength=len(texts)), 1)
        claimed = np.zeros((len(texts), len(filters.languages)))
        for i, chance in enumerate(filters.chance):
            has = (found[:, i // 64] >> np.uint64(i % 64)) & np.uint64(1)
            claimed[:, i] = (np.bincount(owner, has, len(texts)) / n - chance) / max(1 - chance, 1e-9)
        best = claimed.argmax(1)
        score = np.clip(claimed[np.arange(len(texts)), best], 0, 1)
        best[score == 0] = filters.commonest
        names = np.array(filters.languages, dtype=object)[best]
        names[~letters] = UNKNOWN
        return [pa.array(names, pa.string()), np.where(letters, score, 0.0)]

    return annotate(documents, text, name, "lang string, score double", decide)


def with_known_language(documents: DataFrame, filters: LanguageFilters, least_score: float = 0.15) -> DataFrame:
    """The documents in one of the languages learned, with their columns as they are.

    Documents without letters go, and those of which the best language claims
    less than least_score. Text of a learned language scores 0.8 and more, or
    0.3 if most of it is numbers or names; languages that share some letters
    with a learned one, other scripts and random letters stay below 0.1.
    """
    found = fresh_name(documents, "found")
    known = (F.col(f"{found}.lang") != UNKNOWN) & (F.col(f"{found}.score") >= least_score)
    return identify(documents, filters, found).where(known).drop(found)
