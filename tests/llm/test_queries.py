"""The values that queries derive from their operators, over small tables that the test makes up."""

import base64
import hashlib
import random
import re
import zlib

import pytest

from actionlog.llm import queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Good texts are of syllables, bad ones repeat a shout; two languages differ in letters. One text has 60,000 words."""
    rng = random.Random(9)
    path = str(tmp_path_factory.mktemp("tables"))
    word = lambda lang: "".join(rng.choices(["ba", "do", "ki", "lu"] if lang == "xx" else ["sche", "tör", "gn", "waf"], k=3))
    rows = []
    for i in range(240):
        lang = "xx" if i % 2 else "yy"
        text = "BUY!! NOW!! " * rng.randint(30, 60) if i % 5 == 0 else " ".join(word(lang) for _ in range(rng.randint(40, 90))) + "."
        rows.append((i, text, lang, f"s{i % 3}"))
    long = " ".join(word("xx") for _ in range(60_000))
    rows += [(240, long, "xx", None), (241, "new \t" + long, None, None), (242, None, "xx", "s1"), (243, "", None, "s1")]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 5 != 0), 0) for i in range(240)], "doc_id bigint, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    items = [("b", " ".join(long.split()[70:100])), ("a", " ".join(long.split()[500:513])), ("c", "not there")]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    pages = [(1, "http://h/1", "<p>é</p>"), (2, "http://h/2", "<p>é</p>"), (3, None, None)]
    spark.createDataFrame(pages, "page_id bigint, url string, html string").write.parquet(f"{path}/pages.parquet")
    return path, {r[0]: r for r in rows}


def test_contamination(spark, folder):
    path, rows = folder
    got = {r["doc_id"]: r for r in queries.benchmark_contamination(spark, path).collect()}
    assert len(got) == len(rows)
    for i in (240, 241):
        assert (got[i]["n_hit"], got[i]["n_items"], got[i]["items_sha256"], got[i]["contaminated"]) == (43, 2, sha256("a,b"), False)
    assert (got[242]["n_words"], got[242]["items_sha256"]) == (0, sha256(""))


def test_repeated_passages(spark, folder):
    path, rows = folder
    got = {r["doc_id"]: tuple(r)[1:] for r in queries.repeated_passages(spark, path).collect()}
    assert got[240] == (60_000, 0, sha256(rows[240][1]))
    assert got[241] == (60_001, 60_000, sha256("new"))
    assert got[242] == (0, 0, sha256(""))


def test_near_duplicates(spark, folder):
    path, rows = folder
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in queries.near_duplicate_groups(spark, path).collect()}
    assert got[240][1] == got[241][1] == 240 and got[242] == (0, 242)
    assert {got[i][1] for i in range(0, 240, 5)} == {0}


@pytest.mark.parametrize("query,parts,held", [("text_quality", 3, 1), ("document_languages", 4, 2)])
def test_held_out_rows_are_predicted(spark, folder, query, parts, held):
    """Accuracy counts on rows that taught nothing."""
    path, rows = folder
    got = {r["doc_id"]: r for r in getattr(queries, query)(spark, path).collect()}
    assert len(got) == len(rows)
    assert all(r["held_out"] == (zlib.crc32(str(i).encode()) % parts == held) and 0 <= r["score"] <= 1 for i, r in got.items())
    unseen = [i for i in range(240) if got[i]["held_out"]]
    if query == "text_quality":
        right = [got[i]["predicted"] == int(i % 5 != 0) for i in unseen]
        assert all(r["predicted"] == int(r["score"] >= 0.5) for r in got.values())
    else:
        unseen = [i for i in unseen if i % 5]
        right = [got[i]["lang_pred"] == rows[i][2] for i in unseen]
        assert got[242]["lang_pred"] == got[243]["lang_pred"] == "und"
    assert len(unseen) > 40 and sum(right) >= 0.95 * len(right)


def test_archives(spark, folder):
    got = {r["page_id"]: tuple(r)[1:] for r in queries.page_archives(spark, folder[0]).collect()}
    digest = lambda data: base64.b32encode(hashlib.sha1(data).digest()).decode()
    page = "<p>é</p>".encode()
    assert got == {1: (len(page), digest(page), "revisit", 2), 2: (len(page), digest(page), "response", None), 3: (0, digest(b""), "response", None)}


def test_mix_and_page_texts(spark, folder):
    path, rows = folder
    mix = queries.source_mix(spark, path).collect()
    assert {r["doc_id"]: r["size"] for r in mix} == {i: len(WORD.findall(r[1] or "")) for i, r in rows.items()}
    assert all(r["taken"] <= 3 * r["size"] for r in mix)
    assert {r["page_id"]: (r["text"], r["n_chars"]) for r in queries.page_texts(spark, path).collect()} == {1: ("é", 1), 2: ("é", 1), 3: ("", 0)}
