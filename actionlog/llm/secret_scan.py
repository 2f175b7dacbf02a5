"""Finds passwords, keys and tokens in texts.

An Aho-Corasick automaton looks for all keywords in one pass. Regular
expressions run only where a keyword stands and only from there, so a text
without keywords costs no more than that pass. Tokens that carry a checksum are
reported only if it is right. Long hexadecimal numbers have no keyword; they
are found as runs of bytes.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Callable

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from actionlog.llm.batches import annotate, fresh_name
from actionlog.llm.words import text_bytes

SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

#: Digits of the two number systems in which tokens write their checksums.
BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"

_HEX_DIGITS = np.isin(np.arange(256), np.frombuffer(b"0123456789abcdef", np.uint8))
_HEX_LENGTH = 32


def long_enough(match: re.Match) -> bool:
    """An assigned value of 8 characters or more."""
    return len(match[2]) >= 8


def full_access_key(match: re.Match) -> bool:
    return len(match[0]) >= 16


def crc_is_right(match: re.Match) -> bool:
    """The last six characters are the CRC-32 of those between prefix and them, in base 62."""
    body, check = match[1][:-6], match[1][-6:]
    number = 0
    for digit in check:
        number = number * 62 + BASE62.index(digit)
    return number == zlib.crc32(body.encode())


def base58_is_right(match: re.Match) -> bool:
    """The last four of 82 bytes begin the double SHA-256 of the others."""
    number = 0
    for digit in match[0]:
        number = number * 58 + BASE58.index(digit)
    if number.bit_length() > 8 * 82:
        return False
    data = number.to_bytes(82, "big")
    return hashlib.sha256(hashlib.sha256(data[:-4]).digest()).digest()[:4] == data[-4:]


#: kind: keywords in lower case, pattern from the keyword on, further check of a match.
RULES: dict[str, tuple[list[str], re.Pattern, Callable[[re.Match], bool]]] = {
    "assign": (
        ["password", "passwd", "secret", "token", "apikey", "api_key"],
        re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE),
        long_enough,
    ),
    "access": (["akia"], re.compile("AKIA[A-Z0-9]+"), full_access_key),
    "hosting": (["ghp_", "gho_", "ghu_", "ghs_", "ghr_"], re.compile("gh[pousr]_([A-Za-z0-9]{36})(?![A-Za-z0-9])"), crc_is_right),
    "registry": (["npm_"], re.compile("npm_([A-Za-z0-9]{36})(?![A-Za-z0-9])"), crc_is_right),
    "wallet": (["xprv"], re.compile("xprv[1-9A-HJ-NP-Za-km-z]{107}(?![A-Za-z0-9])"), base58_is_right),
}

#: All kinds, in the order in which spans with the same start are listed.
KINDS = ["assign", "access", "hex", "hosting", "registry", "wallet"]


def keyword_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for kind, (keywords, _, _) in RULES.items():
        for keyword in keywords:
            automaton.add_word(keyword, (len(keyword), kind))
    automaton.make_automaton()
    return automaton


def keyword_spans(text: str, hits: list[tuple[int, str]]) -> list[tuple[int, str, int]]:
    """(start, kind, end) of the matches at hits, which are (start, kind) of keywords.

    Within a kind the leftmost match comes first and the next begins after its
    end, also after one that then fails the rule's check.
    """
    after = dict.fromkeys(RULES, 0)
    found = []
    for start, kind in sorted(hits):
        _, pattern, valid = RULES[kind]
        match = pattern.match(text, start) if start >= after[kind] else None
        if match:
            after[kind] = match.end()
            if valid(match):
                found.append((start, kind, match.end()))
    return found


def hex_spans(texts: pa.Array) -> list[tuple[int, int, int]]:
    """(text, start, end) of each longest run of 32 or more hexadecimal digits, in characters."""
    data, offsets = text_bytes(texts)
    digit = np.zeros(len(data) + 2, np.int8)
    digit[1:-1] = _HEX_DIGITS[data]
    turns = np.flatnonzero(np.diff(digit))
    start, end = turns[::2], turns[1::2]
    long = end - start >= _HEX_LENGTH
    start, end = start[long], end[long]
    if not len(start):
        return []
    first = np.append(0, np.cumsum((data & 0xC0) != 0x80))  # characters before each byte
    found = []
    for lo, hi in zip(start.tolist(), end.tolist(), strict=True):
        at = int(np.searchsorted(offsets, lo, "right")) - 1
        while lo < hi:  # a run may go on into the next text
            stop = min(hi, int(offsets[at + 1]))
            if stop - lo >= _HEX_LENGTH:
                found.append((at, int(first[lo] - first[offsets[at]]), int(first[stop] - first[offsets[at]])))
            lo, at = stop, at + 1
    return found


def secret_spans(texts: pa.Array) -> list[list[dict]]:
    """For each text its spans (kind, start, end), by start and then kind."""
    found: list[list[tuple[int, int, str, int]]] = [[] for _ in range(len(texts))]
    automaton = keyword_automaton()
    for i, lowered in enumerate(pc.ascii_lower(texts.fill_null("")).to_pylist()):
        hits = [(end + 1 - length, kind) for end, (length, kind) in automaton.iter(lowered)]
        if hits:
            found[i] += [(start, KINDS.index(kind), kind, end) for start, kind, end in keyword_spans(texts[i].as_py(), hits)]
    for i, start, end in hex_spans(texts):
        found[i].append((start, KINDS.index("hex"), "hex", end))
    return [[{"kind": kind, "start": start, "end": end} for start, _, kind, end in sorted(spans)] for spans in found]


def find_secrets(documents: DataFrame, name: str, text: str = "text", keep_text: bool = True) -> DataFrame:
    """Adds the struct column name with the field spans: (kind, start, end) of every secret.

    Places count characters from 0, the end exclusive; spans go by start, then
    by kind as in KINDS. Spans of different kinds may overlap. A null or empty
    text has no spans. Every row keeps its place and other columns, repeated
    rows included; keep_text=False leaves out the text.
    """
    schema = "spans array<struct<kind: string, start: bigint, end: bigint>>"
    return annotate(documents, text, name, schema, lambda texts: [pa.array(secret_spans(texts), pa.list_(SPAN))], keep_text)


def without_secrets(documents: DataFrame, text: str = "text", mark: str = "[secret]") -> DataFrame:
    """The documents with mark in place of each secret; overlapping ones get one mark. Null texts stay null."""
    name = fresh_name(documents, "masked")

    def mask(texts: pa.Array) -> list:
        out = []
        for value, spans in zip(texts.to_pylist(), secret_spans(texts), strict=True):
            parts, at = [], 0
            for span in spans:
                if span["start"] >= at:
                    parts += [value[at : span["start"]], mark]
                at = max(at, span["end"])
            out.append("".join(parts) + value[at:] if spans else value)
        return [pa.array(out, pa.string())]

    masked = annotate(documents, text, name, "text string", mask, keep_text=False)
    return masked.select(*[F.col(f"{name}.text").alias(text) if c == text else F.col(c) for c in documents.columns])
