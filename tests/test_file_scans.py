"""The chunked in-file order scan against a sequential brute force."""

import re
from collections import defaultdict

from actionlog.operators import files
from actionlog.operators.aggregates import hourly_accepted
from actionlog.sources.records import log_records, read_action_log

DATE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")
TIME = re.compile(r"[0-9]{2}:[0-9]{2}:[0-9]{2}")


def brute_force(recs):
    kept = hourly_accepted(recs, ("stored_name", "line_no", "piece", "event_date", "event_time")).collect()
    by_file = defaultdict(dict)
    for r in kept:
        if DATE.fullmatch(r.event_date) and TIME.fullmatch(r.event_time):
            by_file[r.stored_name][(r.line_no, r.piece)] = f"{r.event_date} {r.event_time}"
    out = {}
    for name, stamps in by_file.items():
        best, late = None, 0
        for key in sorted(stamps):
            s = stamps[key]
            if best is not None and s < best:
                late += 1
            best = s if best is None or s > best else best
        out[name] = (len(stamps), late)
    return out


def test_out_of_order_chunks_agree(spark, data_dir):
    recs = log_records(read_action_log(spark, f"{data_dir}/odd"))
    want = brute_force(recs)
    for chunk in (7, 1000, files.CHUNK_LINES):
        got = {r.stored_name: (r.records, r.out_of_order) for r in files.out_of_order_records(recs, chunk).collect()}
        assert got == want, chunk
