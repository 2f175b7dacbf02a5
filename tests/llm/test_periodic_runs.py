"""Runs against a search through all periods, over texts that the tests make up."""

import random
import re
import time

import pytest

from actionlog.llm import periodic_runs


def runs_by_period(words):
    """Every stretch equal under a shift, for each shift, without those that a smaller period explains."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = None
        for i in range(period, len(words) + 1):
            same = i < len(words) and words[i] == words[i - period]
            if same and start is None:
                start = i - period
            if not same and start is not None:
                if i - start >= max(6, 4 * period):
                    found.setdefault((start, i - start), period)
                start = None
    return sorted((start, length, period) for (start, length), period in found.items())


def collapsed(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


@pytest.fixture(scope="module")
def word_lists():
    rng = random.Random(13)
    out = [[], ["a"], ["a"] * 5, ["a"] * 6, ["a", "b"] * 4, ["a", "b"] * 3 + ["a"], ["a"] * 400, (["x"] * 6 + ["y"]) * 9]
    for _ in range(400):
        alphabet = "abcdefghijklmnop"[: rng.choice([1, 2, 3, 16])]
        words = []
        for _ in range(rng.randint(1, 5)):
            unit = rng.choices(alphabet, k=rng.choice([1, 2, 3, 5, 20]))
            if rng.random() < 0.4:
                unit = unit * rng.randint(2, 7) + rng.choices(alphabet, k=rng.randint(0, 2))
            words += (unit * rng.randint(1, 9))[: rng.randint(1, 300)]
        out.append(words)
    return out


def test_runs_equal_a_search_by_period(word_lists):
    for words in word_lists:
        assert sorted(periodic_runs.runs_of(words)) == runs_by_period(words), words


def test_documents(spark, word_lists):
    """Other columns have names that the operator uses inside; white space is of all kinds."""
    rng = random.Random(1)
    texts = [None, " \n\t", "é\x0bé é é é é", "           "]
    texts += ["".join(w + rng.choice([" ", "\n", " \t "]) for w in words) for words in word_lists]
    documents = spark.createDataFrame([(i % 300, t, "kept") for i, t in enumerate(texts)], "runs int, text string, n_words string")
    rows = periodic_runs.periodic_runs(documents, "found").collect()
    assert len(rows) == len(texts)
    for row in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", row["text"] or "")
        runs = runs_by_period(words)
        found = row["found"]
        assert (found["n_words"], [tuple(r) for r in found["runs"]]) == (len(words), runs)
        assert " ".join(re.findall(r"[^\x20\x09-\x0D]+", found["text"])) == collapsed(words, runs)
        assert (found["strongest"] and tuple(found["strongest"])) == min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=None)
        assert row["n_words"] == "kept"


def test_a_very_long_text_takes_linear_time(spark):
    """Periods within periods, a single word over and over, and one period of a third of a text."""
    rng = random.Random(2)
    unit = rng.choices(range(1000), k=10_000)
    begin = time.perf_counter()
    assert periodic_runs.runs_of([1] * 60_000) == [(0, 60_000, 1)]
    assert periodic_runs.runs_of(unit * 6) == [(0, 60_000, 10_000)]
    assert len(periodic_runs.runs_of(([1] * 9 + [2]) * 6_000)) == 6_001
    assert time.perf_counter() - begin < 60
