"""Extracts the main text of web pages, with the help of the page nearest by URL.

Markup tells article elements and known furniture (menus, forms, adverts) apart.
Every page is compared with the nearest page of the same host in order of URL:
the lines that both have in the same order, by longest common subsequence, may be
the site's template. Without an article element each such line goes. An article
element goes if it has no other lines, like a teaser that the site repeats; one
with lines of its own is text as a whole, and a phrase that two articles happen
to share stays.
"""

from __future__ import annotations

import html as entities
import re
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from actionlog.session import checkpointed

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*)(?:>|\Z)|<[!?][^>]*(?:>|\Z)""", re.S)
_ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
_NOT_SHOWN = re.compile(r"display\s*:\s*none", re.I)

#: Elements without an end tag.
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is no text of the page.
_RAW = frozenset("script style template noscript iframe object svg annotation annotation-xml textarea title head select canvas audio video".split())
#: Elements that hold site furniture.
_FURNITURE = frozenset("nav footer aside form button dialog menu".split())
#: Classes, ids and roles that mark site furniture.
_MARKS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr notice notices notification alert popup modal overlay "
    "nav navbar navigation menu breadcrumb breadcrumbs sidebar aside footer masthead contentinfo complementary search "
    "comment comments disqus respond reply replies share sharing social related recommended newsletter subscribe subscription signup login pagination pager toolbar widget".split()
)
#: Words that classes of furniture add to a mark, as in site-footer or ad-slot.
_BOXES = frozenset(
    "site wrapper container box slot bar unit top bottom left right links list form button buttons area section block module panel region content inner outer posts articles stories items item thread".split()
)
#: Elements that are text of the page whatever their class or id says.
_UNMARKED = frozenset("article main h1 h2 h3 h4 h5 h6".split())
#: Elements within a line of text; all others begin and end a block.
_INLINE = frozenset(
    "math annotation annotation-xml semantics mrow mi mn mo ms mtext mspace mstyle mpadded mphantom mfrac msqrt mroot msub msup msubsup munder mover munderover mmultiscripts mfenced menclose mtable mtr mtd "
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q ruby rp rt s samp small span strike strong sub sup time tt u var wbr".split()
)

#: Zones of a page. ARTICLE is text of a main element; each article element has a higher number of its own.
FURNITURE, PAGE, ARTICLE = 0, 1, 2


def is_mark(name: str) -> bool:
    """Whether a class is a mark, or is put together from marks and words for boxes alone."""
    parts = set(re.findall(r"[^\W\d_]+", name))
    return name in _MARKS or not _MARKS.isdisjoint(parts) and parts <= _MARKS | _BOXES


def is_furniture(name: str, attributes: str) -> bool:
    """Whether the attributes of an element hide it or mark it as site furniture.

    An id made from a heading, such as related-work, has other words than marks and boxes.
    """
    for m in _ATTRIBUTE.finditer(attributes):
        key, value = m[1].lower(), (m[2] or m[3] or m[4] or "").lower()
        if key == "hidden" or key == "style" and _NOT_SHOWN.search(value):
            return True
        if name not in _UNMARKED and (key == "id" and is_mark(value.strip()) or key == "role" and not _MARKS.isdisjoint(value.split()) or key == "class" and any(map(is_mark, value.split()))):
            return True
    return False


def text_blocks(page: str) -> list[tuple[str, int]]:
    """(text, zone) of each block of a page in order; furniture is left out."""
    blocks: list[tuple[str, int]] = []
    held: list[str] = []
    open_: list[tuple[str, int]] = []
    zone, at, articles = PAGE, 0, 0

    def end_block() -> None:
        if held:
            text = " ".join(entities.unescape("".join(held)).split())
            if text and zone != FURNITURE:
                blocks.append((text, zone))
            held.clear()

    while True:
        tag = _TOKEN.search(page, at)
        held.append(page[at : tag.start() if tag else len(page)])
        if not tag:
            end_block()
            return blocks
        at = tag.end()
        if not tag[2]:
            continue
        name = tag[2].lower()
        if name == "br":
            held.append(" ")
        if name not in _INLINE:
            end_block()
        if tag[1]:
            depth = next((i for i in range(len(open_) - 1, -1, -1) if open_[i][0] == name), None)
            if depth is not None:
                if open_[depth][1] != zone or any(x[1] != zone for x in open_[depth:]):
                    end_block()
                zone = open_[depth][1]
                del open_[depth:]
        elif name in _RAW:
            if not tag[3].endswith("/"):
                end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(page, at)
                at = end.end() if end else len(page) if name in ("script", "style") else at
        elif name not in _VOID:
            inner = zone
            if zone != FURNITURE:
                if name in _FURNITURE or name == "header" and zone < ARTICLE or name not in ("html", "body") and tag[3] and is_furniture(name, tag[3]):
                    inner = FURNITURE
                elif name == "article":
                    articles += 1
                    inner = ARTICLE + articles
                elif name == "main":
                    inner = max(zone, ARTICLE)
            if inner != zone:
                end_block()
            open_.append((name, zone))
            zone = inner


def common_subsequence(lines: list[int], other: list[int]) -> list[int]:
    """Places in lines of a longest common subsequence with other.

    A whole number holds a row of the usual table, one bit for each of the
    other's lines: 0 where the subsequence grows. So a row costs a few additions
    of long numbers. Where all rows would take over 128 MB, the lines are halved
    and each half gets its best share of the other's.
    """
    if not lines or not other:
        return []
    if len(lines) * len(other) > 1 << 30 and len(lines) > 1:
        half = len(lines) // 2
        before = subsequence_rows(lines[:half], other)[-1]
        after = subsequence_rows(lines[half:][::-1], other[::-1])[-1]
        grown = lambda row: np.cumsum(np.append(0, 1 - np.unpackbits(np.frombuffer(row.to_bytes(len(other) // 8 + 1, "little"), np.uint8), bitorder="little")[: len(other)].astype(np.int64)))
        cut = int(np.argmax(grown(before) + grown(after)[::-1]))
        return common_subsequence(lines[:half], other[:cut]) + [half + i for i in common_subsequence(lines[half:], other[cut:])]
    rows = subsequence_rows(lines, other, keep=True)
    found, i, j = [], len(lines), len(other)
    while i and j:
        if rows[i] >> (j - 1) & 1:
            j -= 1
        else:
            i -= 1
            if rows[i] >> (j - 1) & 1:
                j -= 1
                found.append(i)
    return found[::-1]


def subsequence_rows(lines: list[int], other: list[int], keep: bool = False) -> list[int]:
    """The table's row before the first line and after each one, or the last row alone."""
    places: dict[int, int] = {}
    for j, line in enumerate(other):
        places[line] = places.get(line, 0) | 1 << j
    full = (1 << len(other)) - 1
    row, rows = full, [full]
    for line in lines:
        grows = row & places.get(line, 0)
        row = (row + grows | row - grows) & full
        if keep:
            rows.append(row)
    return rows if keep else [row]


def candidates(page: str) -> list[tuple[str, int]]:
    """The blocks that may be text: those of its main and article elements, or all if it has none."""
    blocks = text_blocks(page)
    return [x for x in blocks if x[1] >= ARTICLE] or blocks


def without_shared(blocks: list[str], zones: list[int], other: list[int] | None) -> list[str]:
    """The candidates without what the nearest page shares, or all if it shares everything or there is none."""
    shared = set(common_subsequence([line_code(text) for text in blocks], other or []))
    if len(shared) == len(blocks):
        return blocks
    own = {zone for i, zone in enumerate(zones) if i not in shared}
    return [text for i, (text, zone) in enumerate(zip(blocks, zones, strict=True)) if i not in shared or zone == ARTICLE or zone > ARTICLE and zone in own]


def line_code(text: str) -> int:
    """A code of a line that is the same in every process."""
    return int.from_bytes(blake2b(text.encode(), digest_size=8).digest(), "big", signed=True)


def nearest_pages(pages: DataFrame) -> DataFrame:
    """(page_id, other_id): the page before each in order of host and path, or else after it; only of the same host.

    The order is cut into ranges of about equal size, so a host with most of
    the pages is no larger task than others. Where a range begins or ends, the
    edges of its neighbours tell what follows; there are two for each range.
    """
    parts = r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?(?://)?([^/?#]*)([^?#]*)"
    host, path = F.lower(F.regexp_extract("url", parts, 1)), F.regexp_extract("url", parts, 2)
    keys = ["host", "path", "page_id"]
    ordered = pages.where("page_id is not null and url is not null").select(host.alias("host"), path.alias("path"), "page_id").repartitionByRange(*keys).sortWithinPartitions(*keys)
    numbered = checkpointed(ordered.select("host", "page_id", F.monotonically_increasing_id().alias("at"))).withColumn("range", F.shiftright("at", 33))
    page = F.struct("at", "host", "page_id")
    edges = numbered.groupBy("range").agg(F.min(page).alias("first"), F.max(page).alias("last"))
    ranges = Window.orderBy("range")
    edges = edges.select("range", F.lag("last").over(ranges).alias("before"), F.lead("first").over(ranges).alias("after"))
    order = Window.partitionBy("range").orderBy("at")
    near = numbered.select("*", F.lag(page).over(order).alias("previous"), F.lead(page).over(order).alias("next")).join(edges, "range")
    same = lambda inside, edge: F.when(F.coalesce(inside, edge)["host"] == F.col("host"), F.coalesce(inside, edge)["page_id"])
    other = F.coalesce(same(F.col("previous"), F.col("before")), same(F.col("next"), F.col("after")))
    return near.groupBy("page_id").agg(F.min(other).alias("other_id")).where("other_id is not null")


def main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) for every row of (page_id, url, html).

    Blocks are parted by line feeds and have single spaces within. A null or
    empty html, and a page of furniture alone, gives an empty text. A page
    without id, URL or neighbour keeps all that markup doesn't exclude. Of rows
    that share an id, any one's lines stand for the id when another page is
    compared with it.

    Pages are parsed once for the codes of their lines and once for their text,
    which costs less than keeping all texts until the neighbours are known.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = [[line_code(text) for text, _ in text_blocks(x or "")] for x in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(codes, pa.list_(pa.int64()))], names=["page_id", "url", "lines"])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [candidates(x or "") for x in batch.column(2).to_pylist()]
            columns = [pa.array([[text for text, _ in x] for x in found], pa.list_(pa.string())), pa.array([[zone for _, zone in x] for x in found], pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *columns], names=["page_id", "url", "blocks", "zones"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = ["\n".join(without_shared(*x)) for x in zip(*(batch.column(i).to_pylist() for i in (2, 3, 4)), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    pages = pages.select("page_id", "url", "html")
    coded = checkpointed(pages.mapInArrow(encode, "page_id bigint, url string, lines array<bigint>"))
    lines = coded.select(F.col("page_id").alias("other_id"), "lines")
    beside = nearest_pages(coded).join(lines, "other_id").groupBy(F.col("page_id").alias("_page_id")).agg(F.first("lines").alias("lines"))
    parsed = pages.mapInArrow(parse, "page_id bigint, url string, blocks array<string>, zones array<int>")
    compared = parsed.join(beside, F.col("page_id") == F.col("_page_id"), "left").select("page_id", "url", "blocks", "zones", "lines")
    return compared.mapInArrow(compare, "page_id bigint, url string, text string")
