"""Operators on documents against brute force over small, awkward texts that the tests make up."""

import hashlib
import random
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from actionlog.llm import decontamination, language, licenses, mixing, near_duplicates, quality, repeats
from actionlog.llm.known_licenses import LICENSES

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, found string, places int"


def frame(spark, texts, start=0):
    """Documents with two more columns, whose names operators use inside."""
    rows = [(i, t, "xx", f"s{i % 3}" if i % 7 else None, None if t is None else len(t), "kept", 1) for i, t in enumerate(texts, start)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def texts():
    """Random texts with near copies, exact copies, shared passages, nulls and odd characters."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcDé") for _ in range(rng.randint(1, 6)))
    passage = [word() for _ in range(60)]
    out = [None, "", " \t\n", "one", "one", "One two", "\x0b\x0c", "a b c d e", "A B c d E", "x\x00y z"]
    for _ in range(60):
        words = [word() for _ in range(rng.choice([3, 12, 40, 90]))]
        out.append(" ".join(words))
        for _ in range(rng.choice([0, 0, 1, 3])):
            near = list(words)
            for _ in range(rng.randint(0, 3)):
                near[rng.randrange(len(near))] = word()
            out.append(rng.choice([" ", "\n", " \t "]).join(near))
        if rng.random() < 0.3:
            at = rng.randint(0, 30)
            out.append(" ".join(words[:5] + passage[at : at + 25] + words[5:]))
    out.append(" ".join(passage * 40))
    return out


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def shingles_of(text):
    w = words_of(lower(text))
    return {tuple(w[k : k + 5]) for k in range(max(len(w) - 4, 1))} if w else set()


def similarity_by_pairs(texts):
    sets = [shingles_of(t) for t in texts]
    root = list(range(len(sets)))
    for _ in range(len(sets)):
        before = list(root)
        for i, a in enumerate(sets):
            for j in range(i):
                if a and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                    root[i] = root[j] = min(root[i], root[j])
        if before == root:
            break
    return {i: (len(s), root[i]) for i, s in enumerate(sets)}


@pytest.mark.parametrize(("task_shingles", "exact"), [(4_000_000, False), (60, False), (4_000_000, True)])
def test_similarity_groups_lose_no_link(spark, texts, task_shingles, exact):
    """60 shingles a task cut every larger cluster into blocks."""
    got = near_duplicates.similarity_groups(frame(spark, texts), task_shingles=task_shingles, exact=exact)
    got = got.collect()
    assert {r[0]: (r[1], r[2]) for r in got} == similarity_by_pairs(texts)
    sets = [shingles_of(t) for t in texts]
    near = lambda a, b: bool(a) and 100 * len(a & b) >= 75 * len(a | b)
    assert {r.doc_id: r.n_links for r in got} == {i: sum(near(a, b) for j, b in enumerate(sets) if i != j) for i, a in enumerate(sets)}


def test_similar_sets_share_a_prefix_key():
    """At every size and limit, with the shared part as small as may be."""
    rng = np.random.default_rng(2)
    for percent in (50, 75, 80, 100):
        for _ in range(300):
            size = int(rng.integers(1, 60))
            common = -(-percent * size // 100)
            both = rng.integers(0, 2**64, size, np.uint64)
            a, b = np.sort(both), np.sort(both[:common])
            assert near_duplicates.similar(a, b, percent)
            assert set(near_duplicates.prefix_keys(a, percent)) & set(near_duplicates.prefix_keys(b, percent))


def test_links_of_many_near_copies(spark):
    """Every text lacks one or two of the words that all have; sets and blocks don't fit one product."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(90)]
    texts = []
    for _ in range(600):
        gone = rng.sample(range(90), rng.choice([1, 2]))
        texts.append(" ".join(w for i, w in enumerate(words) if i not in gone))
    sets = [shingles_of(t) for t in texts]
    want = [sum(100 * len(a & b) >= 75 * len(a | b) for b in sets) - 1 for a in sets]
    for task_shingles in (4_000_000, 20_000):
        got = near_duplicates.similarity_groups(frame(spark, texts), task_shingles=task_shingles)
        assert [r.n_links for r in got.orderBy("doc_id").collect()] == want
    assert len(set(want)) > 100


def test_a_chain_of_slightly_similar_texts_is_no_large_task(spark, monkeypatch):
    """Each text shares half its words with the next; a cluster in one task would hold them all."""
    rng = random.Random(12)
    pieces = [" ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(60)) for _ in range(301)]
    chain = frame(spark, [f"{a} {b}" for a, b in zip(pieces, pieces[1:])])
    met = []
    links = near_duplicates.links
    monkeypatch.setattr(near_duplicates, "links", lambda rows, percent: met.append(rows) or links(rows, percent))
    got = near_duplicates.similarity_groups(chain, task_shingles=1_000).collect()
    assert all(r[0] == r[2] for r in got)
    largest = met[0].groupBy("root").agg(F.count_distinct("node").alias("n")).agg(F.max("n")).first()[0]
    assert 2 <= largest <= 3


def test_one_document_of_each_group_stays(spark, texts):
    kept = near_duplicates.one_of_each_group(frame(spark, texts))
    assert kept.columns == frame(spark, []).columns
    assert {r.doc_id for r in kept.collect()} == {root for _, root in similarity_by_pairs(texts).values()}


def test_copies_with_equal_or_no_ids_go(spark):
    a, b, c = ("one two three four five six " + x for x in ("a a a a a", "b b b b b", "c c c c c"))
    rows = [(1, a), (1, a), (1, b), (None, b), (None, c), (None, c), (None, c + " c"), (None, None), (None, "alone"), (2, ""), (3, ""), (3, "")]
    kept = near_duplicates.one_of_each_group(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    got = Counter((r.doc_id, (r.text or "-").replace(c + " c", c)) for r in kept)
    assert got == Counter([(1, a), (1, b), (None, c), (None, "-"), (None, "alone"), (2, "-"), (3, "-")])


def test_repeats_are_removed_word_by_word(spark, texts):
    seen, want = set(), {}
    for i, t in enumerate(texts):
        w = words_of(t)
        gone = set()
        for k in range(len(w) - 19):
            window = tuple(w[k : k + 20])
            if window in seen:
                gone.update(range(k, k + 20))
            seen.add(window)
        want[i] = (len(w), len(gone), [x for k, x in enumerate(w) if k not in gone])
    got = repeats.repeated_passages(frame(spark, texts), "cut").select("doc_id", "cut.*", "found").collect()
    assert {r.doc_id: (r.n_words, r.n_removed, words_of(r.text)) for r in got} == want
    assert sum(n for _, n, _ in want.values()) > 100 and all(r.found == "kept" for r in got)
    assert next(r for r in got if r.doc_id == 0).text is None


def test_copies_in_a_slice_send_one_hash_for_all():
    hashes = np.tile(np.arange(50, dtype=np.uint64), 1000)
    doc, position = np.repeat(np.arange(1000)[::-1], 50), np.tile(np.arange(50), 1000)
    still, again = repeats.settle(hashes, doc, position, 0)
    assert set(doc[still]) == {0} and len(still) == 50 and len(again) == 50 * 999
    still, anchors = repeats.settle(hashes, doc, position, 10)
    assert len(still) == 50 and len(anchors) == 50 * 1000


def test_rows_with_equal_ids_repeat_nothing_of_each_other(spark):
    text = " ".join(map(str, range(30)))
    rows = spark.createDataFrame([(1, text), (1, text), (None, text)], "doc_id bigint, text string")
    assert sorted(repeats.repeated_passages(rows, "cut").select("cut.n_removed").toPandas().n_removed) == [0, 0, 30]


def test_texts_that_share_an_id_keep_their_own_words(spark):
    """Repeats of the long texts lie beyond the end of the short ones."""
    words = lambda a, b: " ".join(map(str, range(a, b)))
    rows = [(0, words(0, 30))] + [x for i in (1, None) for x in ((i, words(100, 200) + " " + words(0, 30)), (i, words(500, 525)), (i, "short"))] + [(None, words(300, 340) + " x"), (None, "y " + words(300, 340))]
    got = repeats.repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string"), "cut").select("doc_id", "text", "cut.n_removed", F.col("cut.text").alias("kept")).collect()
    gone = {(r.doc_id, r.text): r.n_removed for r in got}
    assert [gone[x] for x in rows[:7]] == [0, 30, 0, 0, 130, 25, 0]
    assert sorted(gone[x] for x in rows[7:]) == [0, 40]
    assert next(r.kept for r in got if r.n_removed == 30) == words(100, 200)


@pytest.mark.parametrize("pass_chars", [10_000_000, 60])
def test_contamination_against_search_by_words(spark, texts, scratch, pass_chars):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t))
    long = next(t for t in texts if t and len(split(t)) > 85)
    items = [(1, " ".join(split(long)[20:40])), (10, "one"), (2, "A-b c"), (3, None), (4, "..."), (2, "a b c"), (None, "x"), (5, "no such words here")]
    got = decontamination.contamination(frame(spark, texts), spark.createDataFrame(items, "item_id bigint, text string"), "hits", pass_chars=pass_chars).select("doc_id", "hits.*")
    want = {}
    for i, t in enumerate(texts):
        w, hit, names = split(t), set(), set()
        for name, item in items:
            x = split(item)
            for a in range(len(x) - 12 if len(x) > 13 else min(len(x), 1)):
                window = x[a : a + 13]
                for k in range(len(w) - len(window) + 1):
                    if w[k : k + len(window)] == window:
                        hit.update(range(k, k + len(window)))
                        names.add(name)
        want[i] = (len(w), len(hit), sorted(str(x) for x in names if x is not None))
    rows = got.collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in rows} == want
    assert all(sum(s.end - s.begin for s in r.spans) == r.n_hit for r in rows)
    index = decontamination.write_index(frame(spark, texts).coalesce(2), f"{scratch}/index")
    found = decontamination.search_index(index, spark.createDataFrame(items, "item_id bigint, text string"), pass_chars=pass_chars)
    assert sorted(map(tuple, found.select("doc_id", "found.*").collect())) == sorted(map(tuple, rows))


def test_words_near_their_place_match_with_slack(spark, scratch):
    docs = frame(spark, ["the quick red brown fox", "the quick brown fox", "fox brown quick the"])
    items = spark.createDataFrame([(1, "quick brown fox")], "item_id bigint, text string")
    for slack, want in ((0, {1}), (1, {0, 1})):
        rows = decontamination.contamination(docs, items, "hits", slack=slack).where("hits.n_hit > 0").collect()
        assert {r.doc_id for r in rows} == want
        index = decontamination.write_index(docs, f"{scratch}/index{slack}")
        assert {r.doc_id for r in decontamination.search_index(index, items, slack=slack).where("found.n_hit > 0").collect()} == want


def test_a_source_of_empty_texts_gives_nothing(spark):
    docs = spark.range(500).select(F.col("id").alias("doc_id"), F.lit("").alias("text"), F.lit("s").alias("source"))
    assert [tuple(r) for r in mixing.taken_words(docs, shard_words=50).select("size", "taken").distinct().collect()] == [(0, 0)]


@pytest.mark.parametrize("sizes", [[1], [0, 0], [3, 50, 1, 8], [900, 20, 20, 20, 20], [5] * 9])
def test_mix_reaches_its_targets(spark, sizes):
    rows = [(i, " ".join(["w"] * (n // 2 + k * (n % 2))), f"s{i}" if i else None) for i, n in enumerate(sizes) for k in (0, 1)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    order = sorted(range(len(sizes)), key=lambda i: (i == 0, f"s{i}"))
    weight = {i: (5, 2, 1)[k % 3] for k, i in enumerate(order)}
    target, open_ = {}, set(order)
    while open_:
        left = sum(sizes) - sum(target.values())
        share = {i: left * weight[i] / sum(weight[j] for j in open_) for i in open_}
        over = {i for i in open_ if share[i] > 3 * sizes[i]}
        target |= {i: 3.0 * sizes[i] for i in over} if over else share
        open_ = open_ - over if over else set()
    got = mixing.mix(docs, shard_words=10).toPandas()
    again = mixing.mix(docs.repartition(5), shard_words=10).toPandas()
    assert sorted(map(tuple, got.values)) == sorted(map(tuple, again.values))
    assert (got.taken <= 3 * got["size"]).all() and len(got) == len(rows)
    for i, own in got.groupby("doc_id"):
        assert own.target.iloc[0] == pytest.approx(target[i]) and own.source_size.iloc[0] == sizes[i] == own["size"].sum()
        assert abs(own.taken.sum() - target[i]) <= 2


def test_the_mix_holds_the_words_it_takes(spark):
    """Every word is another, so each can be counted in the mix; two rows are equal, and two more share an id."""
    sizes = [40, 3, 0, 25, 7, 60, 1, 12]
    rows = [(i, "\n ".join(f"w{i}.{k}" for k in range(n)), "ab"[i % 2], {}) for i, n in enumerate(sizes)]
    rows += [rows[0], (3, "x y\tz", "b", {}), (None, None, None, {})]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, span map<string, int>")
    for weights in ((5, 2, 1), (1, 9)):
        plan = mixing.taken_words(docs, weights=weights, shard_words=50).collect()
        got = mixing.mixed_documents(docs, weights=weights, shard_words=50)
        assert got.columns == docs.columns
        want = Counter()
        for p in plan:
            text = next(t for i, t, _, _ in rows if i == p.doc_id and len(words_of(t)) == p["size"])
            for a, b in [(0, p["size"])] * p.repeats + [tuple(x) for x in p.spans]:
                want.update((p.doc_id, w) for w in words_of(text)[a:b])
        assert sum(want.values()) == sum(p.taken for p in plan) > 100 and any(p.spans for p in plan)
        assert Counter((r.doc_id, w) for r in got.collect() for w in words_of(r.text)) == want


def test_seats_go_to_highest_quotients(spark):
    claims = [53, 24, 23, 1, 1]
    won = Counter()
    for _ in range(20):
        won[max(range(5), key=lambda i: (claims[i] / (2 * won[i] + 1), -i))] += 1
    rows = spark.createDataFrame(list(enumerate(claims)), "party int, votes bigint")
    got = mixing.apportion(rows, "votes", F.lit(20), ["party"], []).collect()
    assert {r.party: r.quota for r in got} == {i: won[i] for i in range(5)}


def test_language_of_held_out_texts(spark):
    """The two languages are made up: one has only the letters a to g, the other only h to n."""
    rng = random.Random(1)
    text = lambda letters: " ".join("".join(rng.choices(letters, k=5)) for _ in range(30))
    known = spark.createDataFrame([(text(x), name) for x, name in (("abcdefg", "aa"), ("hijklmn", "hh")) for _ in range(200)] + [(None, "aa"), ("abc", None)], "text string, lang string")
    filters = language.learn_filters(known)
    got = language.identify(frame(spark, [text("abcdefg"), text("hijklmn"), None, "", "123 .", "zz"]), filters, "is").select("is.lang", "is.score").collect()
    assert [r.lang for r in got] == ["aa", "hh", "und", "und", "und", "aa"] and all(0 <= r.score <= 1 for r in got)
    assert language.identify(frame(spark, ["a"]), language.learn_filters(known.limit(0)), "is").first()["is"].lang == "und"


def test_quality_of_held_out_texts(spark):
    """Bad texts are made up of one word repeated."""
    rng = random.Random(2)
    good = lambda: " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(60)).capitalize() + "."
    bad = lambda: " ".join(["spam!"] * 60)
    texts = [good() if i % 4 else bad() for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(0, 300, 3)] + [(7, None), (None, 1)], "doc_id bigint, quality int")
    docs = frame(spark, texts)
    scores = quality.quality_scores(docs, quality.learn_quality(docs.where("doc_id < 300"), labels), "is").where("doc_id >= 300").collect()
    assert sum((r["is"].score >= 0.5) == (r.doc_id % 4 > 0) for r in scores) >= 97
    nothing = quality.learn_quality(docs.limit(0), labels.limit(0))
    assert quality.quality_scores(frame(spark, [None, "", "a"]), nothing, "is").where("is.score = 0.5").count() == 3


def test_licenses_are_found_in_other_spellings(spark):
    mit = "Copyright (c) 2020 Jane Doe\n\n" + LICENSES[0][1].replace("sublicense", "sub-license").upper()
    got = licenses.license_matches(frame(spark, [mit, "Some words.\n* licensed under the Apache Licence, version 2.0\nMore.", None, "", "the above copyright notice"]), licenses.known_licenses(spark)).orderBy("doc_id").collect()
    assert [(r.license_id, r.notices) for r in got] == [("MIT", []), (None, ["Apache-2.0"]), (None, []), (None, []), (None, [])]
    assert got[2].text_sha256 == hashlib.sha256(b"").hexdigest()


def test_licenses_below_copyright_lines_without_a_year(spark):
    mit = LICENSES[0][1]
    texts = [f"{line}\n\n{mit}" for line in ("Copyright Jane Doe", "Copyright The Project Authors. All rights reserved.", "COPYRIGHT: Jane", "© Jane")] + ["Licensed under the MIT License."]
    got = licenses.license_matches(frame(spark, texts), licenses.known_licenses(spark)).orderBy("doc_id").collect()
    assert [r.license_id for r in got] == ["MIT"] * 4 + [None]
    assert got[4].notices == ["MIT"]


def test_long_licenses_and_their_notices_are_found(spark):
    whole = {"Apache-2.0": "Apache-2.0", "GPL-3": "GPL-3.0-only", "LGPL-2.1": "LGPL-2.1-only", "MPL-2.0": "MPL-2.0", "CC0-1.0": "CC0-1.0"}
    lines = {
        "Released under the Apache License, Version 2.0.": "Apache-2.0", "This work is licensed under CC BY 4.0.": "CC-BY-4.0", "# SPDX-License-Identifier: MPL-2.0": "MPL-2.0",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": "CC-BY-SA-4.0",
        "Distributed under the terms of the GNU GPL v3 or later": "GPL-3.0-or-later", "This software is licensed under the GNU General Public License, version 2.": "GPL-2.0-only", "Licensed under the sun.": None,
    }
    folder = Path("/usr/share/common-licenses")
    texts = [(folder / x).read_text() for x in whole if (folder / x).exists()] + [f"Some words.\n{x}\nMore." for x in lines]
    got = licenses.license_matches(frame(spark, texts), licenses.known_licenses(spark)).orderBy("doc_id").collect()
    assert [r.license_id for r in got] == [x for name, x in whole.items() if (folder / name).exists()] + [None] * len(lines)
    assert [r.notices for r in got[-len(lines) :]] == [[x] if x else [] for x in lines.values()]


def test_no_operator_minds_an_empty_table(spark):
    none = frame(spark, [])
    items = spark.createDataFrame([], "item_id bigint, text string")
    for rows in (near_duplicates.similarity_groups(none), repeats.repeated_passages(none, "x"), decontamination.contamination(none, items, "x"), mixing.mix(none), licenses.license_matches(none, licenses.known_licenses(spark))):
        assert rows.count() == 0
    assert decontamination.contamination(frame(spark, ["a b"]), items, "x").where("x.n_words = 2 and x.n_hit = 0").count() == 1
