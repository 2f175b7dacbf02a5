"""Partial copies, shapes of rejected records and visitor sketches against plain Python."""

import random
import re
import unicodedata

import pytest
from pyspark.sql import functions as F

from actionlog.operators import file_overlap, quality
from actionlog.operators.visitors import dated_visitors
from actionlog.plans import visitor_sketches as V
from actionlog.sources.records import log_records

LOG = "stored_name string, line_no bigint, line string"


def contained(contents):
    """(part, whole): (records, share) of all pairs of files."""
    out = {}
    for a in contents:
        for b in contents:
            if a != b and contents[a] and ((len(contents[a]), b) < (len(contents[b]), a)):
                out[a, b] = len(contents[a]), len(contents[a] & contents[b]) / len(contents[a])
    return out


@pytest.mark.parametrize("sample", [4096, 500])
def test_partial_copies(spark, sample):
    """All files share a header; some are broken off, mixed or renamed. 500 samples leave the middle open."""
    rng = random.Random(6)
    line = lambda: str(rng.random())
    files = {"1_base": [line() for _ in range(2000)], "2_other": [line() for _ in range(2500)], "3_blank": ["", " "], "4_small": [line() for _ in range(3)]}
    base = files["1_base"]
    files |= {"5_cut": base[:900], "6_copy": list(base), "7_copy": base[::-1], "8_mixed": base[:500] + [line() for _ in range(300)], "9_little": base[:200] + [line() for _ in range(800)]}
    files |= {"a_grown": base + [line() for _ in range(50)], "b_same_size": base[:1700] + [line() for _ in range(300)], "c_small": files["4_small"][:2] + [line()]}
    rows = [(name, i, x + " " * (i % 3)) for name, lines in files.items() for i, x in enumerate(["header", *lines] if len(lines) > 5 else lines)]
    got = {(r[0], r[1]): (r[2], r[3]) for r in file_overlap.partial_file_copies(log_records(spark.createDataFrame(rows + rows[:99], LOG)), sample=sample).collect()}
    want = contained({name: {x.strip() for x in lines if x.strip()} | ({"header"} if len(lines) > 5 else set()) for name, lines in files.items()})
    assert all(pair in got for pair, (_, share) in want.items() if share >= 0.55)
    for pair, (n, share) in got.items():
        assert want[pair][0] == n and want[pair][1] >= 0.45 and abs(share / want[pair][1] - 1) < 0.1


def test_partial_copies_of_the_tables(spark, data_dir):
    log = spark.read.parquet(f"{data_dir}/odd/action_log.parquet")
    contents = {}
    for name, record in log_records(log).select("stored_name", "record").distinct().collect():
        text = record.strip("".join(map(chr, range(33))))
        if text:
            contents.setdefault(name, set()).add(text)
    want = contained(contents)
    got = {(r[0], r[1]): r[3] for r in file_overlap.partial_file_copies(log_records(log)).collect()}
    assert {p for p, (_, share) in want.items() if share >= 0.55} <= set(got) <= {p for p, (_, share) in want.items() if share >= 0.45}
    assert all(abs(share / want[p][1] - 1) < 0.1 for p, share in got.items())


def shape(text):
    out, word = [], ""
    for c in text.strip("".join(map(chr, range(33)))) + "\0":
        kind = unicodedata.category(c)
        if kind[0] == "L" or kind == "Nd":
            word += c
            continue
        if word:
            out.append("9" if all(unicodedata.category(x) == "Nd" for x in word) else "a")
            word = ""
        out.append(" " if re.match(r"\s", c) and c not in "\x1c\x1d\x1e\x1f" else c)
    return re.sub(" +", " ", "".join(out[:-1]))


def test_shapes(spark, data_dir):
    texts = ["530617,,09:15:00,01lm,-5,True,0", "", " \t", "a1b2 3  4\u00a0\u3000x", "٣٤,é٣,😀😀", "9" * 50_000 + "!", "x_1-2.5e3"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", quality.text_shape(F.col("t"))).collect()
    assert [r[1] for r in rows] == [shape(t) for t in texts]
    assert rows[0][1] == "9,,9:9:9,a,-9,a,9"
    records = log_records(spark.read.parquet(f"{data_dir}/odd/action_log.parquet"))
    got = quality.rejected_line_shapes(records).collect()
    rejected = quality.quarantine(records, "hourly").collect()
    want = {}
    for r in rejected:
        want.setdefault((r.reject_reason, shape(r.line)), []).append(r)
    assert {(r.reject_reason, r["shape"]): (r.records, r.stored_files) for r in got} == {k: (len(v), len({r.stored_name for r in v})) for k, v in want.items()}
    assert all(r.example in {x.line for x in want[r.reject_reason, r["shape"]]} for r in got)


def test_visitors_of_any_range(spark, data_dir, scratch):
    records = log_records(spark.read.parquet(f"{data_dir}/sf0.01/action_log.parquet"))
    early = F.xxhash64("stored_name") % 3 == 0
    for part in (records.where(early), records.where(~early), records.where(early)):
        V.add_visitors(spark, part, f"{scratch}/s")
    users = {}
    for user, day in dated_visitors(records).select("user_id", "_day").distinct().collect():
        users.setdefault(day, set()).add(user)
    got = V.range_unique_visitors(spark, f"{scratch}/s").collect()
    assert len(got) == 3 * len(users)
    for r in got:
        last = next(d for d in users if str(d) == r.last_date)
        exact = len(set().union(*(u for d, u in users.items() if 0 <= (last - d).days < r.days)))
        assert abs(r.approx_visitors / exact - 1) < 0.05
    everyone = len(set().union(*users.values()))
    assert abs(V.visitors_between(spark, f"{scratch}/s", "2000-01-01", "2100-01-01") / everyone - 1) < 0.05
    assert V.visitors_between(spark, f"{scratch}/none", "2000-01-01", "2100-01-01") == 0
