"""Finds known licences by the digest of their canonical text.

Built-in DataFrame operations only: texts are brought to one form, digested and
joined to the digests of known licences by equality.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from actionlog.llm.known_licenses import EQUIVALENT_SPELLINGS, LICENSES, LONG_LICENSES, NAMES

#: What follows "copyright" where a licence speaks about it.
_ABOUT_COPYRIGHT = "holders?|owners?|ownership|notices?|laws?|licen[cs]es?|statements?|interests?|treaty|treaties|permission|disclaimer|status|protection|act|and|or|is|in|on|to|of|the software|the program|resulting|as|applicable|terms|by"

#: A line that states whose copyright it is, with or without a year, and not what a licence says about copyright.
_COPYRIGHT_LINE = r"(?m)^[^\p{L}\p{N}\n]*(?:copyright[^\p{L}\n]*(?:\(c\)|©|\d)|copyright[ :]+(?!(?:" + _ABOUT_COPYRIGHT + r")\b)\p{L}|\(c\)[^\p{L}\n]*\d|©|all rights reserved).*$"

#: What stands before the name of a licence in a line that states it, in canonical form.
_LEAD_IN = (
    r"(?m)^ ?(?:(?:(?:this|these|the|all|our) (?:\p{L}+ ){1,3}(?:is|are) )?(?:hereby )?(?:made )?(?:dual )?"
    r"(?:licensed|released|distributed|published|available|provided|shared|covered) (?:under|by) (?:the )?(?:terms of )?(?:(?:the|an?) )?"
    r"|(?:spdx license identifier|license) )"
)


def canonical_lines(text: Column) -> Column:
    """A text in lower case with usual spellings, without copyright lines and punctuation, its lines kept apart."""
    text = F.lower(text)
    for variant, usual in EQUIVALENT_SPELLINGS:
        text = F.replace(text, F.lit(variant), F.lit(usual))
    text = F.regexp_replace(text, _COPYRIGHT_LINE, "")
    return F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", " ")


def canonical(lines: Column) -> Column:
    return F.trim(F.regexp_replace(lines, r"[ \n]+", " "))


def known_licenses(spark: SparkSession) -> DataFrame:
    """The licences and notices that come with this package: license_id, and either text or the sha256 of the canonical text."""
    notices = [(license_id, f"Licensed under {name}") for license_id, names in NAMES.items() for name in names]
    rows = [(*x, None) for x in LICENSES + notices] + [(license_id, None, sha256) for license_id, sha256 in LONG_LICENSES]
    return spark.createDataFrame(rows, "license_id string, text string, sha256 string")


def license_matches(documents: DataFrame, licenses: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """For every document: doc_id, text_sha256, license_id and notices.

    license_id names the licence that the entire text is, null if it is none or
    only says under which licence something stands;
    notices lists, sorted, the licences that a line of the text states on its
    own, after any usual lead-in. text_sha256 digests the canonical text, which groups unknown licences
    that differ in form alone. A null text counts as empty and matches nothing.
    If two licences have the same canonical text, the first by name is taken.
    licenses has license_id and text, and may have the sha256 of canonical texts
    that it doesn't hold; those are only found as entire documents.
    """
    known = licenses.select("license_id", canonical(canonical_lines(F.col("text"))).alias("known")).where("known <> ''")
    known = known.select("license_id", F.explode(F.array_distinct(F.array("known", F.regexp_replace("known", _LEAD_IN, "licensed under ")))).alias("known"))
    bounds = known.select(F.length("known"), F.left("known", F.lit(8))).distinct().collect()
    lengths, starts = ({r[i] for r in bounds} for i in (0, 1))
    notice = F.regexp_replace("known", _LEAD_IN, "licensed under ").startswith("licensed under ")
    digests = known.select(F.sha2("known", 256).alias("sha256"), "license_id", notice.alias("notice"))
    if "sha256" in licenses.columns:
        digests = digests.union(licenses.where("sha256 is not null").select("sha256", "license_id", F.lit(False)))
    digests = digests.groupBy("sha256").agg(F.min("license_id").alias("license_id"), F.min("notice").alias("notice"))

    lines = documents.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("doc_id"), canonical_lines(F.coalesce(F.col(text), F.lit(""))).alias("lines"))
    possible = F.filter(F.transform(F.split(F.regexp_replace("lines", _LEAD_IN, "licensed under "), "\n"), lambda x: F.trim(x)), lambda x: F.left(x, F.lit(8)).isin(starts) & F.length(x).isin(lengths))
    parts = lines.select("row", "doc_id", F.sha2(canonical(F.col("lines")), 256).alias("whole"), F.transform(possible, lambda x: F.sha2(x, 256)).alias("stated"))
    parts = parts.select("row", "doc_id", "whole", F.posexplode(F.concat(F.array("whole"), F.array_distinct("stated"))).alias("at", "sha256"))
    found = parts.join(digests, "sha256", "left")
    return found.groupBy("row", "doc_id", "whole").agg(
        F.max(F.when((F.col("at") == 0) & ~F.col("notice"), F.col("license_id"))).alias("license_id"),
        F.array_sort(F.collect_set(F.when(F.col("at") > 0, F.col("license_id")))).alias("notices"),
    ).select("doc_id", F.col("whole").alias("text_sha256"), "license_id", "notices")
