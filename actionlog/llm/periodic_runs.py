"""Finds stretches of a text that repeat the same words over and over, and cuts them to one copy.

A suffix automaton holds all phrases of a text, each state's link leading to
its shorter endings. Reading the text again word by word, the path of links
from the state of what was read so far gets that word's place as its new
colour, so a state's colour is the place where its phrases last ended. A path
segment of one colour tells the longest ending that last stood there. If it
reaches back to its own last end or further, two copies touch: a square, which
is followed to both sides while words one period apart are equal.

Segments are kept as in a link-cut tree: an access joins the path up to the
root under one colour and cuts it off what lies below. As all states are known
before the first access, the paths that segments live on are chosen once, by
weight, and a stack for each does for the usual search trees.

Only words around phrases that come back soon are looked at this way: a run of
four periods has a phrase of three words recur within a period at each place
but its first period, which one sort of all phrases shows.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from actionlog.llm.batches import annotate
from actionlog.llm.words import full_runs, mixed, ngrams, split_words

#: A run has at least so many periods and words.
PERIODS, WORDS = 4, 6
_PHRASE = 3


class SuffixAutomaton:
    """States of all phrases of a list of words; link: a state's longest ending that has more places."""

    def __init__(self, words: list[int]):
        self.length, self.link, follow = [0], [-1], [{}]
        self.prefix = []  # the state of everything up to each word
        length, link, last = self.length, self.link, 0
        for word in words:
            state = len(length)
            length.append(length[last] + 1)
            link.append(0)
            follow.append({})
            at = last
            while at >= 0 and word not in follow[at]:
                follow[at][word] = state
                at = link[at]
            if at >= 0:
                found = follow[at][word]
                if length[found] != length[at] + 1:
                    whole, found = found, len(length)
                    length.append(length[at] + 1)
                    link.append(link[whole])
                    follow.append(follow[whole].copy())
                    link[whole] = found
                    while at >= 0 and follow[at].get(word) == whole:
                        follow[at][word] = found
                        at = link[at]
                link[state] = found
            self.prefix.append(state)
            last = state

    def path_tops(self) -> list[int]:
        """For each state the top of its heavy path: any state has few paths above it."""
        order = np.argsort(self.length, kind="stable").tolist()[1:]
        weight, heavy, top = [1] * len(self.link), [0] * len(self.link), list(range(len(self.link)))
        for state in reversed(order):
            above = self.link[state]
            weight[above] += weight[state]
            if not heavy[above] or weight[state] > weight[heavy[above]]:
                heavy[above] = state
        for state in order:
            above = self.link[state]
            if above and heavy[above] == state:
                top[state] = top[above]
        return top

    def last_ends(self) -> Iterator[tuple[int, int, int]]:
        """(end, length, before): the length words up to place end last ended at place before, and no longer ending did."""
        top, length, link = self.path_tops(), self.length, self.link
        segments: dict[int, list[tuple[int, int]]] = {}  # by top of a path: (length at the lower end, colour), lowest first
        for end, state in enumerate(self.prefix):
            while state > 0:
                above, size = top[state], length[state]
                stack = segments.setdefault(above, [])
                reached = 0
                while stack and stack[-1][0] <= size:
                    reached, before = stack.pop()
                    yield end, reached, before
                if stack and reached < size:
                    yield end, size, stack[-1][1]
                stack.append((size, end))
                state = link[above]


def runs_of(words: list[int]) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run: a stretch of at least 4 periods and 6 words that can't be longer."""
    found, known = [], {}  # known: where the latest run of each period ends
    for end, length, before in SuffixAutomaton(words).last_ends():
        period = end - before
        if length + period < max(WORDS, PERIODS * period) or known.get(period, 0) > end:
            continue
        start, stop = end + 1 - length - period, end + 1
        while start and words[start - 1] == words[start - 1 + period]:
            start -= 1
        while stop < len(words) and words[stop] == words[stop - period]:
            stop += 1
        known[period] = stop
        found.append((start, stop - start, period))
    return found


def returning(hashes: np.ndarray, first: np.ndarray) -> list[tuple[int, int]]:
    """Stretches of words, in order and apart, that hold all runs of texts whose words begin at first."""
    at = np.flatnonzero(full_runs(first, _PHRASE, len(hashes)))
    if not len(at):
        return []
    text = np.searchsorted(first, at, "right").astype(np.uint64)
    phrase = mixed(ngrams(hashes, _PHRASE)[at] ^ mixed(text))
    order = np.argsort(phrase, kind="stable")
    again = np.flatnonzero(phrase[order][1:] == phrase[order][:-1])
    since = np.zeros(len(hashes) + 2, np.int64)  # words since the phrase last began, 0 for never
    since[at[order[again + 1]] + 1] = at[order[again + 1]] - at[order[again]]
    turns = np.flatnonzero(np.diff((since > 0).astype(np.int8)))
    lo, hi = turns[::2], turns[1::2]
    if not len(lo):
        return []
    nearest = np.minimum.reduceat(np.where(since > 0, since, len(since)), lo + 1)
    wide = hi - lo >= np.maximum(WORDS - _PHRASE, (PERIODS - 1) * nearest - _PHRASE + 1)
    out: list[tuple[int, int]] = []
    for a, b in zip(lo[wide].tolist(), hi[wide].tolist(), strict=True):
        text = int(np.searchsorted(first, a, "right"))
        longest = (b - a + _PHRASE - 1) // (PERIODS - 1)
        a, b = max(a - longest, int(first[text - 1])), min(b + _PHRASE - 1, int(first[text]))
        while out and a < out[-1][1]:
            before = out.pop()
            a, b = min(a, before[0]), max(b, before[1])
        out.append((a, b))
    return out


def periodic_runs(documents: DataFrame, name: str, text: str = "text", keep_text: bool = True) -> DataFrame:
    """Adds the runs of each text as a struct column called name.

    Words are parted by ASCII white space and compared as they are, numbered
    from 0. A run is a stretch of at least 4 periods and 6 words whose words
    are equal one period apart, the smallest such period counting, and that no
    neighbouring word extends. Fields: n_words; runs (start, length, period),
    by start, then period; strongest, the run of the most periods, of equal
    ones the first (null without runs); text, in which each run keeps its
    first period: a word goes if any run holds it after that. A text that
    loses words has the others joined by single spaces; any other stays as it
    is. Null texts have no words and become empty. Rows and their other
    columns stay, repeated rows included.

    A text is one task's work. Memory grows with the words around its runs, by
    about a kilobyte each.
    """

    def find(texts: pa.Array) -> list:
        words = split_words(texts)
        runs: list[list[tuple[int, int, int]]] = [[] for _ in range(len(texts))]
        for lo, hi in returning(words.hashes, words.first):
            at = int(np.searchsorted(words.first, lo, "right")) - 1
            numbers = np.unique(words.hashes[lo:hi], return_inverse=True)[1].tolist()
            runs[at] += [(lo - int(words.first[at]) + start, length, period) for start, length, period in runs_of(numbers)]
        kept = texts.fill_null("").to_pylist()
        strongest = []
        for i, found in enumerate(runs):
            found.sort(key=lambda run: (run[0], run[2]))
            strongest.append(max(found, key=lambda run: Fraction(run[1], run[2]), default=None))
            if found:
                lo, hi = int(words.first[i]), int(words.first[i + 1])
                gone = np.zeros(hi - lo + 1, np.int64)
                for start, length, period in found:
                    gone[start + period] += 1
                    gone[start + length] -= 1
                stays = lo + np.flatnonzero(np.cumsum(gone)[:-1] == 0)
                kept[i] = b" ".join(words.data[a:b].tobytes() for a, b in zip(words.start[stays].tolist(), words.end[stays].tolist(), strict=True)).decode()
        run = pa.struct([(field, pa.int64()) for field in ("start", "length", "period")])
        row = lambda found: None if found is None else dict(zip(("start", "length", "period"), found, strict=True))
        return [
            np.diff(words.first).astype(np.int64), pa.array([[row(x) for x in found] for found in runs], pa.list_(run)),
            pa.array([row(x) for x in strongest], run), pa.array(kept, pa.string()),
        ]

    run = "struct<start: bigint, length: bigint, period: bigint>"
    return annotate(documents, text, name, f"n_words bigint, runs array<{run}>, strongest {run}, text string", find, keep_text)
