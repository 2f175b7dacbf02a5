"""Finds stored files that are largely contained in another one.

A file is the set of its distinct records.  Of each file the records with the
smallest hashes are a sample; how many of them another file has estimates how
much of the file that is.  Files are only compared if they share one of the rarer
records of a sample, so a record that all files have, such as a header, brings
none together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from actionlog.functions.text import java_trim
from actionlog.session import checkpointed


def partial_file_copies(records: DataFrame, least_share: float = 0.5, sample: int = 4096) -> DataFrame:
    """Pairs of stored files of which one has at least about ``least_share`` of the other's records.

    Records are trimmed, and empty ones left out.  The part is the file with
    fewer distinct records, of equal ones the bytewise larger name.  Files of
    up to ``sample`` distinct records are compared exactly; the share of larger
    ones is within 0.04 of the truth (five standard errors).  Equal files are
    compared with others once, whatever their number.  Columns: part_name,
    whole_name, part_records, approx_share.
    """
    text = java_trim(F.col("record"))
    content = checkpointed(
        records.where(text != "").select("stored_name", F.xxhash64(text).alias("hash")).distinct()
    )
    digest = [F.sum(F.xxhash64("hash", F.lit(seed)).cast("decimal(38,0)")) for seed in (1, 2)]
    files = content.groupBy("stored_name").agg(F.count(F.lit(1)).alias("n"), F.struct(*digest).alias("digest"))
    equal = Window.partitionBy("n", "digest")
    files = checkpointed(files.select("stored_name", "n", F.min("stored_name").over(equal).alias("group")))
    groups = files.where("stored_name = group").select("group", "n")
    unique = content.join(groups.select(F.col("group").alias("stored_name")), "stored_name", "left_semi").withColumnRenamed("stored_name", "group")

    by_hash = Window.partitionBy("group").orderBy(F.xxhash64("hash", F.lit(3)), "hash")
    sampled = unique.select("*", F.row_number().over(by_hash).alias("place")).where(F.col("place") <= sample).drop("place")
    spread = unique.groupBy("hash").agg(F.count(F.lit(1)).alias("files"))
    by_rarity = Window.partitionBy("group").orderBy("files", "hash")
    sampled = sampled.join(spread, "hash").select("group", "hash", F.row_number().over(by_rarity).alias("place"))
    sampled = checkpointed(sampled.join(groups, "group").withColumn("size", F.least("n", F.lit(sample))))

    # A file that has the share of a sample has one of its records even if it lacks all the commonest it may lack.
    rare = sampled.where(F.col("place") <= F.col("size") - F.ceil(F.col("size") * least_share) + 1).select(F.col("group").alias("part"), "hash", F.col("n").alias("part_n"))
    other = unique.join(groups, "group").select(F.col("group").alias("whole"), "hash", F.col("n").alias("whole_n"))
    smaller = (F.col("part_n") < F.col("whole_n")) | ((F.col("part_n") == F.col("whole_n")) & (F.col("part") > F.col("whole")))
    pairs = rare.join(other, "hash").where(smaller).select("part", "whole").distinct()
    probes = pairs.join(sampled.select(F.col("group").alias("part"), "hash", "size"), "part")
    shared = probes.join(unique.withColumnRenamed("group", "whole"), ["whole", "hash"]).groupBy("part", "whole", "size").agg(F.count(F.lit(1)).alias("common"))
    shares = shared.select("part", "whole", (F.col("common") / F.col("size")).alias("share")).where(F.col("share") >= least_share)

    # Pairs of groups stand for all pairs of their files, and each file is a whole copy of its group's others.
    shares = shares.union(groups.select("group", "group", F.lit(1.0)))
    left = files.select(F.col("stored_name").alias("a"), F.col("group").alias("part"), F.col("n").alias("part_records"))
    right = files.select(F.col("stored_name").alias("b"), F.col("group").alias("whole"), F.col("n").alias("whole_records"))
    named = shares.join(left, "part").join(right, "whole").where((F.col("part") != F.col("whole")) | (F.col("a") > F.col("b")))
    turned = (F.col("part_records") == F.col("whole_records")) & (F.col("a") < F.col("b"))
    return named.select(
        F.when(turned, F.col("b")).otherwise(F.col("a")).alias("part_name"), F.when(turned, F.col("a")).otherwise(F.col("b")).alias("whole_name"),
        "part_records", F.col("share").alias("approx_share"),
    )
