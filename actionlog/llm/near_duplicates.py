"""Joins documents whose sets of word n-grams are similar, and groups those that are linked.

Equal sets are one class from the start. Classes that share a min-hash key may
be similar. All that share some key with the smallest class of that key form a
cluster around it, so whoever shares a key meets there, and a chain of slightly
similar texts is many small clusters and not one large one. Inside a cluster a
signature tree finds every link.
Its nodes hold the OR of their documents' token bitmaps and the range of their
sizes, and a walk over pairs of nodes leaves out each pair whose greatest
possible overlap is too small. What remains is compared exactly.

The walk passes over pairs that are in one group already. To say how many links
a document has, the sets of each group are counted against each other with
matrix products; of these only the sums leave a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from actionlog.llm.batches import annotate, fresh_name, join_once, row_hash
from actionlog.llm.components import connected_components
from actionlog.llm.words import mixed, ngrams, split_words
from actionlog.session import checkpointed

#: A pair at a similarity of 0.75 shares no key with a probability of (1 - 0.75 ** 4) ** 48 = 1.2e-8.
_BANDS, _ROWS = 48, 4
_FACTORS = (mixed(np.arange(1, _BANDS * _ROWS + 1, dtype=np.uint64)) | np.uint64(1)).astype(np.uint32)[:, None]
_BAND = mixed(np.arange(1000, 1000 + _BANDS, dtype=np.uint64))
_BITS, _FANOUT = 8192, 8


def shingle_sets(texts: pa.Array, length: int) -> Iterator[np.ndarray]:
    """For each text its distinct runs of length words, sorted; all its words as one run if it has fewer."""
    words = split_words(texts, lower=True)
    runs = ngrams(words.hashes, length)
    for lo, hi in zip(words.first[:-1], words.first[1:], strict=True):
        if hi - lo >= length:
            yield np.unique(runs[lo : hi - length + 1])
        elif hi > lo:
            yield ngrams(words.hashes[lo:hi], int(hi - lo)) ^ np.uint64(hi - lo)
        else:
            yield np.zeros(0, np.uint64)


def set_digest(shingles: np.ndarray) -> int:
    return int((mixed(shingles).sum() + np.uint64(len(shingles))).view(np.int64))


def min_hash_keys(shingles: np.ndarray) -> np.ndarray:
    """One key for each band of min-hashes."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(_FACTORS), 0xFFFFFFFF, np.uint32)
    for k in range(0, len(low), 2048):
        np.minimum(least, (low[None, k : k + 2048] * _FACTORS).min(1), out=least)
    key = _BAND
    for row in least.reshape(_BANDS, _ROWS).T:
        key = mixed(key ^ row.astype(np.uint64))
    return key.view(np.int64)


def prefix_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """The smallest shingles of a sorted set, so many that each similar set has one of its own among them."""
    return shingles[: len(shingles) + percent * len(shingles) // -100 + 1].view(np.int64)


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether 100 * intersection >= percent * union."""
    if len(a) > len(b):
        a, b = b, a
    if 100 * len(a) < percent * len(b):
        return False
    at = np.searchsorted(b, a)
    at[at == len(b)] = 0
    common = int(np.count_nonzero(b[at] == a))
    return 100 * common >= percent * (len(a) + len(b) - common)


class Groups:
    """Disjoint sets of 0 .. n - 1."""

    def __init__(self, label: np.ndarray):
        first: dict = {}
        self.parent = [first.setdefault(x, i) for i, x in enumerate(label.tolist())]

    def find(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = self.parent[self.parent[i]]
            i = self.parent[i]
        return i

    def join(self, i: int, j: int) -> None:
        i, j = self.find(i), self.find(j)
        self.parent[max(i, j)] = min(i, j)


class SignatureTree:
    """Levels of nodes, leaves first; node i of a level has the nodes 8 * i .. 8 * i + 7 below it."""

    def __init__(self, sets: list[np.ndarray], group: np.ndarray):
        bits = np.zeros((len(sets), _BITS // 8), np.uint8)
        for i, s in enumerate(sets):
            flag = np.zeros(_BITS, bool)
            flag[(s & np.uint64(_BITS - 1)).astype(np.int64)] = True
            bits[i] = np.packbits(flag)
        bits = bits.view(np.uint64)
        size = np.array([len(s) for s in sets])
        level = {"bits": bits, "low": size, "high": size, "spare": size - np.bitwise_count(bits).sum(1, dtype=np.int64), "group": group}
        self.levels = [level]
        while len(level["low"]) > 1:
            at = np.arange(0, len(level["low"]), _FANOUT)
            least, most = np.minimum.reduceat(level["group"], at), np.maximum.reduceat(level["group"], at)
            level = {
                "bits": np.bitwise_or.reduceat(level["bits"], at), "low": np.minimum.reduceat(level["low"], at), "high": np.maximum.reduceat(level["high"], at),
                "spare": np.maximum.reduceat(level["spare"], at), "group": np.where((least == most) & (least >= 0), least, -1),
            }
            self.levels.append(level)

    def may_link(self, depth: int, i: np.ndarray, j: np.ndarray, percent: int) -> np.ndarray:
        """Whether documents below nodes i and j, not yet in one group, can be similar.

        Tokens that two sets share have their bits in both bitmaps; spare counts
        the tokens of a set that share a bit with others of it.
        """
        x = self.levels[depth]
        open_ = (x["group"][i] < 0) | (x["group"][i] != x["group"][j])
        open_ &= (100 * x["high"][i] >= percent * x["low"][j]) & (100 * x["high"][j] >= percent * x["low"][i])
        at = np.flatnonzero(open_)
        for k in range(0, len(at), 4096):
            part = at[k : k + 4096]
            a, b = i[part], j[part]
            shared = np.bitwise_count(x["bits"][a] & x["bits"][b]).sum(1, dtype=np.int64) + np.minimum(x["spare"][a], x["spare"][b])
            shared = np.minimum(shared, np.minimum(x["high"][a], x["high"][b]))
            open_[part] = (100 + percent) * shared >= percent * (x["low"][a] + x["low"][b])
        return open_

    def pairs(self, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of documents that the bounds leave, by a walk from the root with itself."""
        waiting = [(len(self.levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
        while waiting:
            depth, i, j = waiting.pop()
            if len(i) > 8192:
                half = len(i) // 2
                waiting += [(depth, i[half:], j[half:]), (depth, i[:half], j[:half])]
                continue
            kept = self.may_link(depth, i, j, percent)
            i, j = i[kept], j[kept]
            if depth == 0:
                yield i[i < j], j[i < j]
            elif len(i):
                below = np.arange(_FANOUT)
                a = np.broadcast_to((i[:, None] * _FANOUT + below)[:, :, None], (len(i), _FANOUT, _FANOUT)).reshape(-1)
                b = np.broadcast_to((j[:, None] * _FANOUT + below)[:, None, :], (len(i), _FANOUT, _FANOUT)).reshape(-1)
                inside = (a <= b) & (b < len(self.levels[depth - 1]["low"]))
                waiting.append((depth - 1, a[inside], b[inside]))


def linked_groups(sets: list[np.ndarray], cluster: np.ndarray, label: np.ndarray, percent: int) -> Groups:
    """Groups of sets that are linked; sets with equal labels are known to be."""
    groups = Groups(label)
    hub: dict = {}
    for i, c in enumerate(cluster.tolist()):  # most copies are close to the first of their cluster
        h = hub.setdefault(c, i)
        if groups.find(h) != groups.find(i) and similar(sets[h], sets[i], percent):
            groups.join(h, i)
    root = np.array([groups.find(i) for i in range(len(sets))])
    order = np.lexsort(([len(s) for s in sets], root, cluster))
    tree = SignatureTree([sets[i] for i in order], root[order])
    for a, b in tree.pairs(percent):
        for i, j in zip(order[a].tolist(), order[b].tolist(), strict=True):
            if groups.find(i) != groups.find(j) and similar(sets[i], sets[j], percent):
                groups.join(i, j)
    return groups


def overlaps(lists: list[np.ndarray], rows: int, columns: int = 512) -> Iterator[np.ndarray]:
    """For rows lists at a time, how many values each has in common with every list; no list repeats a value."""
    _, value, times = np.unique(np.concatenate(lists), return_inverse=True, return_counts=True)
    place = np.repeat(np.arange(len(lists)), [len(x) for x in lists])
    shared = times[value] > 1
    place, value = place[shared], (np.cumsum(times > 1) - 1)[value[shared]]
    order = np.argsort(value, kind="stable")
    place, value = place[order], value[order]
    ends = np.searchsorted(value, np.arange(0, np.count_nonzero(times > 1) + columns, columns))
    for at in range(0, len(lists), rows):
        common = np.zeros((min(rows, len(lists) - at), len(lists)))
        for k, (lo, hi) in enumerate(pairwise(ends)):
            has = np.zeros((len(lists), columns), np.float32)
            has[place[lo:hi], value[lo:hi] - k * columns] = 1
            common += has[at : at + rows] @ has.T
        yield common


def count_links(sets: list[np.ndarray], copies: np.ndarray, met: list[np.ndarray], block: np.ndarray, percent: int, rows: int = 256) -> np.ndarray:
    """For each set the copies of all others that are linked with it.

    Pairs that have a value of met in common are left out, and so are pairs of
    one block if there are two.
    """
    size, counts = np.array([len(s) for s in sets]), []
    two = block.min() < block.max()
    for at, common, before in zip(range(0, len(sets), rows), overlaps(sets, rows), overlaps(met, rows), strict=True):
        own = np.arange(at, at + len(common))
        linked = (100 * common >= percent * (size[own, None] + size - common)) & (before == 0)
        linked[own - at, own] = False
        if two:
            linked &= block[own, None] != block
        counts.append(linked @ copies)
    return np.concatenate(counts)


def links_in_clusters(table: pa.Table, place: np.ndarray, sets: list[np.ndarray], group: np.ndarray, percent: int) -> np.ndarray:
    """count_links() of each set over all clusters of a task; row i of the table is about set place[i].

    Linked sets share a cluster and a group. If they share several clusters,
    they count in the one with the smallest root.
    """
    root, first = table.column("root").to_numpy(), np.unique(place, return_index=True)[1]
    copies, block = (table.column(c).to_numpy()[first] for c in ("copies", "block"))
    roots = [np.array(x, np.int64) for x in table.column("roots").take(pa.array(first)).to_pylist()]
    members = np.unique(np.stack([root, group[place], place]), axis=1)
    starts = np.flatnonzero(np.any(members[:2, 1:] != members[:2, :-1], axis=0)) + 1
    counts = np.zeros(len(sets), np.int64)
    for lo, hi in pairwise([0, *starts.tolist(), members.shape[1]]):
        if hi - lo > 1:
            at = members[2, lo:hi]
            counts[at] += count_links([sets[i] for i in at], copies[at], [roots[i][roots[i] < members[0, lo]] for i in at], block[at], percent)
    return counts


def links(rows: DataFrame, percent: int) -> DataFrame:
    """Edges (a, b) that connect what is linked within each (part, block) of rows.

    If rows tell copies and roots, n_links has the links of a in clusters that
    are not cut into blocks.
    """
    counted = "roots" in rows.columns

    def link(table: pa.Table) -> pa.Table:
        node, first, place = np.unique(table.column("node").to_numpy(), return_index=True, return_inverse=True)
        once = table.take(pa.array(first))
        sets = [np.frombuffer(x, np.uint64) for x in once.column("shingles").to_pylist()]
        groups = linked_groups(sets, once.column("root").to_numpy(), once.column("label").to_numpy(), percent)
        group = np.array([groups.find(i) for i in range(len(node))])
        edges = {"a": node, "b": node[group]}
        if counted:
            whole = table.column("block")[0].as_py() < 0
            edges["n_links"] = links_in_clusters(table, place, sets, group, percent) if whole else np.zeros(len(node), np.int64)
        return pa.table(edges)

    return rows.groupBy("part", "block").applyInArrow(link, "a bigint, b bigint" + (", n_links bigint" if counted else ""))


def links_between_blocks(rows: DataFrame, percent: int) -> DataFrame:
    """(a, n_links) in clusters that are cut into blocks: each pair of blocks is a task. Linked sets have equal labels."""

    def count(table: pa.Table) -> pa.Table:
        node, first, place = np.unique(table.column("node").to_numpy(), return_index=True, return_inverse=True)
        sets = [np.frombuffer(x, np.uint64) for x in table.column("shingles").take(pa.array(first)).to_pylist()]
        group = np.unique(table.column("label").to_numpy()[first], return_inverse=True)[1]
        return pa.table({"a": node, "n_links": links_in_clusters(table, place, sets, group, percent)})

    met = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    met = met.withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
    return met.groupBy("root", "low", "high").applyInArrow(count, "a bigint, n_links bigint")


def similarity_groups(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = 5, percent: int = 75, task_shingles: int = 4_000_000, exact: bool = False) -> DataFrame:
    """(doc_id, n_shingles, component_id, n_links) for every document.

    Two documents link when their sets of length-word shingles (A-Z as a-z) have
    a Jaccard similarity of percent / 100 or more; component_id is the smallest
    id reachable by links, and n_links the number of documents linked with this
    one, copies included. A text with fewer words is one shingle; a null or
    empty text has an empty set and is linked with nothing. Rows with equal
    ids stay separate; a null id is never a component's smallest unless all
    are null.

    Min-hash keys leave out a pair at the limit once in some 80 million. With
    exact the keys are a share of the shingles themselves, which leave out none;
    long texts then have many, and texts that only share a passage meet too.

    A document is in a cluster for each of its keys at most, and usually in one
    or two. A task compares sets of about task_shingles shingles together. A larger
    cluster is cut into blocks: each is compared with the first block, and then
    with what this left outside the cluster's largest group. To count links, all
    pairs of its blocks are compared.
    """
    texts = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return grouped_rows(texts, length, percent, task_shingles, exact, with_links=True).select("doc_id", "n_shingles", "component_id", "n_links")


def grouped_rows(texts: DataFrame, length: int = 5, percent: int = 75, task_shingles: int = 4_000_000, exact: bool = False, with_links: bool = False) -> DataFrame:
    """similarity_groups() of (doc_id, text, ...) with all columns but the text, and with group, which tells groups apart even if they share an id.

    n_links is only there with_links.
    """
    others = [c for c in texts.columns if c != "text"]
    keys = (lambda s: prefix_keys(s, percent)) if exact else min_hash_keys

    def describe(texts: pa.Array) -> list:
        sets = list(shingle_sets(texts, length))
        return [pa.array([len(s) for s in sets], pa.int64()), pa.array([set_digest(s) for s in sets], pa.int64()), pa.array([keys(s) if len(s) else None for s in sets], pa.list_(pa.int64()))]

    sets = checkpointed(annotate(texts, "text", "set", "n bigint, node bigint, keys array<bigint>", describe).select(*others, "set.*"))
    classes = sets.where("n > 0").groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("n").alias("n"), F.first("keys").alias("keys"), F.count(F.lit(1)).alias("copies"))
    copies = ["copies"] if with_links else []
    keyed = classes.select("node", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.min("node").alias("hub"), F.max("node").alias("last")).where("hub <> last").select("key", "hub")
    clusters = keyed.join(shared, "key").select(F.col("node").alias("_node"), F.col("hub").alias("root")).distinct()

    members = classes.select("node", "doc_id", "n", *copies).join(clusters, F.col("node") == F.col("_node")).drop("_node")
    blocks = members.groupBy("root").agg(F.ceil(F.sum("n") / task_shingles).alias("blocks"), F.sum("n").alias("words"))
    members = checkpointed(members.join(blocks.withColumnRenamed("root", "_root"), F.col("root") == F.col("_root")).drop("_root"))
    parts = F.lit(members.agg(F.ceil(F.sum("n") / task_shingles).alias("parts")).first()["parts"] or 1)
    members = members.withColumn("part", F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("root"), parts)).otherwise(F.col("root")))
    members = members.withColumn("block", F.when(F.col("blocks") == 1, F.lit(-1).cast("bigint")).otherwise(F.pmod(F.xxhash64("node"), "blocks")))

    def spell(texts: pa.Array) -> list:
        sets = list(shingle_sets(texts, length))
        return [pa.array([set_digest(s) for s in sets], pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())]

    places = members.groupBy("node", F.col("doc_id").alias("_doc_id"), "n", *copies).agg(F.collect_list(F.struct("root", "part", "block", "blocks")).alias("places"))  # one for each key at most
    wanted = texts.select("doc_id", "text").join(places, F.col("doc_id").eqNullSafe(F.col("_doc_id"))).drop("_doc_id")
    spelled = annotate(wanted, "text", "set", "digest bigint, shingles binary", spell, keep_text=False).where("set.digest = node")
    for_links = [*copies, F.col("places.root").alias("roots")] if with_links else []
    spelled = spelled.select("node", "n", F.col("set.shingles").alias("shingles"), F.explode("places").alias("place"), *for_links)
    spelled = spelled.select("node", "place.*", "n", "shingles", F.col("node").alias("label"), *(["copies", "roots"] if with_links else []))
    large = members.where("blocks > 1").limit(1).count() > 0
    if large:
        spelled = checkpointed(spelled)
    everywhere = F.explode(F.when((F.col("blocks") > 1) & (F.col("block") == 0), F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array("block")))
    found = checkpointed(links(spelled.withColumn("block", everywhere), percent))
    groups = connected_components(found)
    if large:
        labelled = spelled.where("blocks > 1").drop("label").join(groups.select(F.col("node").alias("_node"), F.col("root").alias("label")), F.col("node") == F.col("_node"), "left").drop("_node").withColumn("label", F.coalesce("label", "node"))
        main = labelled.groupBy("root", "label").agg(F.count(F.lit(1)).alias("size")).groupBy("root").agg(F.max_by("label", F.struct("size", "label")).alias("main"))
        labelled = labelled.join(main.withColumnRenamed("root", "_root"), F.col("root") == F.col("_root")).drop("_root")
        rest = labelled.where("label <> main")
        runs = rest.groupBy("root").agg(F.ceil(F.sum("n") / task_shingles).alias("runs")).withColumnRenamed("root", "_root")
        rest = rest.join(runs, F.col("root") == F.col("_root")).drop("_root")
        spread = rest.withColumn("run", F.pmod(F.xxhash64("node", F.lit(1)), "runs")).withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        held = labelled.join(runs, F.col("root") == F.col("_root")).drop("_root").withColumn("run", F.explode(F.sequence(F.lit(0), F.col("runs") - 1)))
        again = spread.select(*spelled.columns, "run").union(held.select(*spelled.columns, "run"))
        found = checkpointed(found.union(links(again.withColumn("part", F.xxhash64("root", "run")), percent)))
        groups = connected_components(found)

    if with_links:
        counts = found.select("a", "n_links")
        if large:
            grouped = spelled.where("blocks > 1").drop("label").join(groups.select(F.col("node").alias("_node"), F.col("root").alias("label")), F.col("node") == F.col("_node")).drop("_node")
            counts = counts.union(links_between_blocks(grouped, percent))
        counts = counts.groupBy("a").agg(F.sum("n_links").alias("others"))
        classes = classes.join(counts, F.col("node") == F.col("a"), "left").withColumn("n_links", F.col("copies") - 1 + F.coalesce("others", F.lit(0)))
    linked = ["n_links"] if with_links else []
    ids = classes.select("node", "doc_id", *linked).join(groups.withColumnRenamed("node", "_node"), F.col("node") == F.col("_node"), "left").select("node", "doc_id", F.coalesce("root", "node").alias("root"), *linked)
    smallest = ids.groupBy("root").agg(F.min("doc_id").alias("component_id")).withColumnRenamed("root", "_root")
    named = ids.join(smallest, F.col("root") == F.col("_root")).select(F.col("node").alias("_node"), "root", "component_id", *linked)
    key = F.when(F.col("n") > 0, F.col("node")).otherwise(F.xxhash64("doc_id", F.lit("empty")))
    return sets.select(*others, "n", key.alias("key")).join(named, F.col("key") == F.col("_node"), "left").select(
        *others, F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
        F.when(F.col("n") > 0, F.col("root")).alias("group"), *[F.coalesce(c, F.lit(0)).alias(c) for c in linked],
    )


def one_of_each_group(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each similarity group, with its columns as they are.

    It is the one with the smallest id, and of several with that id, or if none
    has one, the one with the smallest hash. Documents without words are in no
    group and stay; rows that are equal in all columns count as one.
    """
    rows = grouped_rows(documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), row_hash(documents).alias("row")))
    counted = rows.groupBy(F.coalesce("group", "row").alias("group"), "doc_id", "row").agg(F.count(F.lit(1)).alias("copies"))
    first = counted.groupBy("group").agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row", "copies")).alias("first"))
    kept = fresh_name(documents, "kept")
    return join_once(documents, checkpointed(first.select("first.row", "first.copies", F.lit(True).alias("value"))), kept).drop(kept)
