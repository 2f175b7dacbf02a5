"""Archives, page texts and vector search over small inputs that the tests make up."""

import base64
import hashlib

import numpy as np
import pytest

from actionlog.llm import archives, main_text, vector_search

PAGES = "page_id bigint, url string, html string, original string"


def test_archives_round_trip(spark, scratch):
    html = ["<p>é</p>\r\n\r\n", None, "", "<p>é</p>\r\n\r\n", "x" * 5000, "WARC/1.1\r\n\r\n"]
    rows = [(i, f"http://h/ä b?q={i}\n" if i else None, h, "kept") for i, h in enumerate(html)] + [(None, "u", "", "kept")]
    index = archives.write_bundles(spark.createDataFrame(rows, PAGES).coalesce(1), scratch, frame_bytes=1500, bundle_bytes=6000)
    read = {r.page_id: r for r in archives.read_bundles(index).collect()}
    assert len(read) == len(rows)
    for i, url, h, _ in rows:
        payload = (h or "").encode()
        original = {0: 3, 1: 2, None: 2}.get(i)
        r = read[i]
        assert (r.url, r.payload_bytes, r.payload_digest) == (url, len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert (r.record_type, r.refers_to) == (("response", None) if original is None else ("revisit", original))
        assert bytes(r.payload) == (payload if original is None else b"")
    one = archives.fetch_records(index.where("page_id = 4")).collect()
    assert [(r.page_id, bytes(r.payload)) for r in one] == [(4, b"x" * 5000)]


def test_an_empty_table_makes_no_archive(spark, scratch):
    index = archives.write_bundles(spark.createDataFrame([], PAGES), scratch)
    assert archives.read_bundles(index).count() == 0


@pytest.mark.parametrize("html,want", [
    (None, ""), ("", ""), ("<nav>Menu</nav>", ""), ("plain &amp; simple", "plain & simple"),
    ("<nav>Menu</nav><article><h1>A  title</h1><p>One<br>two <b>thr</b>ee</p><aside>Ad</aside><p>&eacute;&nbsp;x</article><footer>F</footer>", "A title\nOne two three\né x"),
    ('<body><main><header><h1>T</h1></header><p>Text</p><div class="ad">Buy</div><section id="comments"><p>First!</p></section></main></body>', "T\nText"),
    ('<article><p>a</p><form>Mail <input></form><script>if (a < b) "</p>"</script><!-- <p>x</p> --><p>b</article>', "a\nb"),
    ("<article><p>open <b>end", "open end"),
    ('<article class="post has-sidebar"><h2 id="related-work">Related</h2><section id="search-algorithms"><p>Text</p></section></article>', "Related\nText"),
    ('<main class="widget"><h1 id="notice">T</h1><p data-id="menu" data-role="search">a</p><p title="a hidden class=ad">b</p><p hidden>c</p></main>', "T\na\nb"),
    ('<div><p>a</p><div class="related-posts">b</div><div class="comments-area">c</div><div class="sponsored-content">d</div><div id="comment-section">e</div></div>', "a"),
    ("<article><p>So <math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x=2</annotation></math> holds.</p></article>", "So x=2 holds."),
    ('<article><p>a</p><div class="x ad-slot">b</div><div class=site-footer>c</div><div role="search">d</div><div id="menu">e</div></article>', "a"),
])
def test_main_text_by_markup(spark, html, want):
    page = spark.createDataFrame([(1, "http://h/1", html, "")], PAGES)
    assert main_text.main_text(page).first().text == want


def longest_common(a, b):
    table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
    return table[-1][-1]


def test_common_subsequences_are_longest():
    rng = np.random.default_rng(2)
    assert main_text.common_subsequence([1, 2, 1], [2, 1]) == [1, 2]
    for n in range(300):
        a, b = (rng.integers(0, 1 + n % 7, rng.integers(0, 40)).tolist() for _ in range(2))
        found = main_text.common_subsequence(a, b)
        rest = iter(b)
        assert len(found) == longest_common(a, b) and found == sorted(found) and all(a[i] in rest for i in found)


def test_very_long_pages_are_halved():
    rng = np.random.default_rng(3)
    a, b = (rng.integers(0, 50_000, 40_000).tolist() for _ in range(2))
    shared = list(range(60_000, 61_000))
    a[5_000:5_000], b[30_000:30_000] = shared, shared
    found = main_text.common_subsequence(a, b)
    rest = iter(b)
    assert len(found) >= 1_000 and all(a[i] in rest for i in found)


def test_an_empty_table_has_no_texts(spark):
    assert main_text.main_text(spark.createDataFrame([], PAGES)).count() == 0


def test_escaped_addresses_stay_as_they_are():
    """Other readers see the address itself; ours also gets back what no URI may hold."""
    for url, uri in (("http://h/a%20b?q=%C3%A9", "http://h/a%20b?q=%C3%A9"), ("http://h/ä b%", "http://h/%C3%A4%20b%")):
        record = archives.warc_record(1, url, b"x", None, "2026-01-01T00:00:00Z")
        assert f"WARC-Target-URI: {uri}\r\n".encode() in record
        assert archives.parse_record(record, 0)[0]["url"] == url


def test_exact_search_equals_all_pairs(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(500, 12))
    base = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<double>")
    got = vector_search.nearest(base, base.where("vec_id % 5 = 0"), block=128, exact=True).orderBy("query_id", "rank").collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T - 9 * np.eye(500)
    assert [r.vec_id for r in got] == [int(j) for i in range(0, 500, 5) for j in np.argsort(-near[i])[:5]]


def test_template_lines_go_where_no_markup_tells(spark):
    page = lambda text: f"<div>Our site</div><div>{text}</div><div>All about us</div>"
    rows = [(1, "http://a/x/1", page("first"), ""), (2, "https://a/x/2?q", page("second"), ""), (3, "http://b/x/1", page("alone"), ""), (4, "http://c/1", page("copy"), ""), (5, "http://c/2", page("copy"), ""), (None, None, page("no id"), "")]
    got = {r.page_id: r.text for r in main_text.main_text(spark.createDataFrame(rows, PAGES)).collect()}
    whole = lambda text: f"Our site\n{text}\nAll about us"
    assert got == {1: "first", 2: "second", 3: whole("alone"), 4: whole("copy"), 5: whole("copy"), None: whole("no id")}


def test_articles_that_the_site_repeats_go(spark):
    """A phrase that two articles share stays, as does the text of copies."""
    page = lambda text: f"<article><p>{text}</p><p>And so on.</p></article><article><h2>Subscribers read more</h2><p>From our shop</p></article>"
    rows = [(1, "http://a/1", page("first"), ""), (2, "http://a/2", page("second"), ""), (3, "http://b/1", page("copy"), ""), (4, "http://b/2", page("copy"), "")]
    got = {r.page_id: r.text for r in main_text.main_text(spark.createDataFrame(rows, PAGES)).collect()}
    whole = "copy\nAnd so on.\nSubscribers read more\nFrom our shop"
    assert got == {1: "first\nAnd so on.", 2: "second\nAnd so on.", 3: whole, 4: whole}


def test_nearest_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(600, 16))
    vectors[7] = vectors[3]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)] + [(600, None, ""), (601, [0.0] * 16, ""), (602, [float("nan")] * 16, ""), (603, [None] * 16, ""), (604, [1.0], "")]
    base = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, score string")
    got = vector_search.nearest(base, base.where("vec_id % 10 = 0"), block=100).toPandas()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T - 9 * np.eye(600)
    found = 0
    for i in range(0, 600, 10):
        own = got[got.query_id == i].sort_values("rank")
        assert list(own["rank"]) == [1, 2, 3, 4, 5] and own.score.values == pytest.approx(near[i][own.vec_id])
        found += len(set(own.vec_id) & set(np.argsort(-near[i])[:5]))
    assert found >= 0.9 * 300
    ties = vector_search.nearest(base, base.where("vec_id = 3")).orderBy("rank").first()
    assert (ties.vec_id, round(ties.score, 12)) == (7, 1)
    few = vector_search.nearest(base.where("vec_id < 3"), base.where("vec_id = 0"))
    assert few.count() == 2 and vector_search.nearest(base.limit(0), base).count() == 0
