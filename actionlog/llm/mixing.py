"""Mixes sources to target weights: whole blocks of words go to sources by highest quotients.

Built-in DataFrame operations only. Sizes of documents are counted once; all
later steps work on narrow rows or on one row for each source and shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from actionlog.llm.batches import fresh_name, join_once, row_hash
from actionlog.session import checkpointed

WORD = r"[^\x20\x09-\x0D]+"
_SPAN = "struct<begin: bigint, end: bigint>"


def target_sizes(sources: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: float = 3) -> DataFrame:
    """Adds weight and target to rows of (source, source_size, ...), one for each source.

    Sources in order of code points, null last, take the weights in turn. They
    share the sum of all sizes by weight, but none gets over most times its own
    size; what such sources leave is shared by weight among the others. Sources
    in order of size to weight fill up one after another, so running sums over
    that order give the level at which the rest shares.
    """
    order = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    by_fill = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").isNull(), "source")
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    full = most * F.col("source_size").cast("double")
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    return (
        sources.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (order % len(weights) + 1).cast("int")))
        .withColumn("cap", full)
        .withColumn("level", level)
        .withColumn("at", F.row_number().over(by_fill))
        .withColumn("open", F.min(F.when(F.col("cap") > F.col("level") * F.col("weight"), F.struct("at", "level"))).over(everything))
        .withColumn("target", F.when(F.col("at") >= F.col("open.at"), F.col("open.level") * F.col("weight")).otherwise(F.col("cap")))
        .drop("cap", "level", "open", "at")
    )


def apportion(rows: DataFrame, claim: str, seats: Column, key: list[str], group: list[str]) -> DataFrame:
    """Adds quota: the seats of each group, dealt to its rows by Sainte-Lague.

    A seat goes to the highest quotient claim / (2 * seats so far + 1); ties go
    to the first row in order of key. With n rows in a group, the quota of a
    row with share s of the claims is within s * n + 1 of s * seats, so only
    quotients in that range are ranked, about 5 * n of them.
    """
    whole = Window.partitionBy(*group) if group else Window.partitionBy(F.lit(0))
    share = F.coalesce(F.try_divide(F.col(claim), F.sum(claim).over(whole)), F.lit(0.0))
    reach = F.ceil(share * F.count(F.lit(1)).over(whole)) + 1
    ranged = (
        rows.withColumn("_seats", seats.cast("bigint"))
        .withColumn("_share", share)
        .withColumn("_reach", reach)
        .withColumn("_low", F.greatest(F.lit(0), F.floor(F.col("_share") * F.col("_seats")) - F.col("_reach")))
        .withColumn("_left", F.col("_seats") - F.sum("_low").over(whole))
    )
    quotients = ranged.withColumn("_k", F.explode(F.expr("sequence(_low, _low + 2 * _reach + 1)")))
    ranked = quotients.withColumn("_rank", F.row_number().over((Window.partitionBy(*group) if group else Window.partitionBy(F.lit(0))).orderBy((F.col(claim) / (2 * F.col("_k") + 1)).desc(), *key, "_k")))
    won = F.sum(F.when((F.col("_rank") <= F.col("_left")) & (F.col(claim) > 0), 1).otherwise(0))
    return ranked.groupBy(*rows.columns, "_low").agg(won.alias("_won")).withColumn("quota", F.col("_low") + F.col("_won")).drop("_low", "_won")


def taken_words(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source", weights: tuple[float, ...] = (5, 2, 1), most: int = 3, shard_words: int = 4_000_000, seed: int = 17) -> DataFrame:
    """Which words the mix takes of each document: row, doc_id, size, source_size, target, taken, repeats, spans.

    The entire text is taken repeats times, and each of spans (begin, end), in
    words, once more; taken is the number of all these words. row is the
    row_hash of the document.

    Documents of a source are dealt to shards of about shard_words words by a
    seeded hash of their id; each counts as a word more, so empty texts have their shards too. Blocks of equal length (a thousandth of the mean
    source, 1 to 256 words) go to sources, and then to the shards of each
    source, by highest quotients. A shard's quota takes every document as often
    as it holds the whole shard, and the rest as blocks in a row from a seeded
    place in the shard's seeded order. No document is taken over most times.

    A null or empty text has size 0 and takes nothing; a null source is a source
    of its own; documents with equal ids stay separate rows.
    """
    sized = checkpointed(documents.select(row_hash(documents).alias("row"), F.col(doc_id).alias("doc_id"), F.col(source).cast("string").alias("source"), F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("bigint").alias("size")))
    targets = target_sizes(sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("texts")), weights, most)
    whole = Window.partitionBy(F.lit(0))
    block = F.greatest(F.lit(1), F.least(F.lit(256), F.floor(F.sum("source_size").over(whole) / (1000 * F.count(F.lit(1)).over(whole)))))
    targets = targets.withColumn("block", block).withColumn("shards", F.ceil((F.col("source_size") + F.col("texts")) / shard_words) + F.lit(1)).drop("texts")
    quotas = apportion(targets, "target", F.round(F.sum("target").over(whole) / F.col("block")), ["weight", "source"], [])
    quotas = checkpointed(quotas.withColumnRenamed("quota", "source_quota"))

    dealt = sized.join(quotas.select(F.col("source").alias("_source"), "shards"), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    dealt = dealt.withColumn("order", F.xxhash64("doc_id", F.lit(seed))).withColumn("shard", F.pmod("order", "shards")).drop("shards")
    within = Window.partitionBy("source", "shard").orderBy("order", "doc_id", "size", "row").rowsBetween(Window.unboundedPreceding, -1)
    placed = dealt.withColumn("start", F.coalesce(F.sum("size").over(within), F.lit(0)))

    shards = dealt.groupBy("source", "shard").agg(F.sum("size").alias("shard_size")).join(quotas.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    shards = apportion(shards, "shard_size", F.col("source_quota"), ["shard"], ["source"])
    words = F.least(F.col("quota") * F.col("block"), most * F.col("shard_size"))
    shards = shards.select(
        F.col("source").alias("_source"), F.col("shard").alias("_shard"), "shard_size", "source_size", "target",
        F.coalesce(F.floor(F.try_divide(words, F.col("shard_size"))), F.lit(0)).alias("rounds"),
        F.coalesce(F.try_mod(words, F.col("shard_size")), F.lit(0)).alias("rest"),
        (F.pmod(F.xxhash64("source", "shard", F.lit(seed)), F.greatest(F.floor(F.col("shard_size") / F.col("block")), F.lit(1))) * F.col("block")).alias("from"),
    )
    joined = placed.join(shards, F.col("source").eqNullSafe(F.col("_source")) & (F.col("shard") == F.col("_shard")))

    def overlap(begin: Column, end: Column) -> Column:
        first = F.greatest(begin - F.col("start"), F.lit(0)).cast("bigint")
        return F.struct(first.alias("begin"), F.greatest(first, F.least(end - F.col("start"), F.col("size"))).cast("bigint").alias("end"))

    stop = F.col("from") + F.col("rest")
    length = lambda x: x["end"] - x["begin"]
    spans = F.array(overlap(F.lit(0), stop - F.col("shard_size")), overlap(F.col("from"), F.least(stop, F.col("shard_size"))))
    found = joined.withColumn("spans", F.filter(spans, lambda x: length(x) > 0))
    entire = F.exists("spans", lambda x: length(x) == F.col("size"))
    found = found.withColumn("repeats", (F.col("rounds") + entire.cast("int")).cast("bigint")).withColumn("spans", F.when(entire, F.array().cast(f"array<{_SPAN}>")).otherwise(F.col("spans")))
    taken = F.col("repeats") * F.col("size") + F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, x: n + length(x))
    return found.select("row", "doc_id", "size", "source_size", "target", taken.alias("taken"), "repeats", "spans")


def mix(documents: DataFrame, *args, **kwargs) -> DataFrame:
    """How many words the mix takes of each document: doc_id, size, source_size, target, taken. Arguments are those of taken_words()."""
    return taken_words(documents, *args, **kwargs).select("doc_id", "size", "source_size", "target", "taken")


def mixed_documents(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source", **kwargs) -> DataFrame:
    """The mix itself: a row for each time that a text, or a span of it, is taken, with the document's other columns.

    Documents of which nothing is taken have no row. Further arguments are those of taken_words().
    """
    taken = taken_words(documents, doc_id, text, source, **kwargs).where("taken > 0")
    entire = F.array_repeat(F.lit(None).cast(_SPAN), F.col("repeats").cast("int"))
    found = taken.select("row", F.concat(entire, "spans").alias("spans")).groupBy("row").agg(F.count(F.lit(1)).alias("copies"), F.flatten(F.collect_list("spans")).alias("value"))
    span = fresh_name(documents, "span")
    rows = join_once(documents, checkpointed(found), span).withColumn(span, F.explode(span))
    begin, end = F.col(span)["begin"].cast("int"), F.col(span)["end"].cast("int")
    words = F.regexp_extract_all(text, F.lit(WORD + r"[\x20\x09-\x0D]*"), F.lit(0))
    part = F.rtrim(F.array_join(F.slice(words, begin + 1, end - begin), ""), F.lit(" \t\n\x0b\x0c\r"))
    return rows.withColumn(text, F.when(F.col(span).isNull(), F.col(text)).otherwise(part)).drop(span)
