"""Helpers to compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

TABLES = ("action_log", "uploads", "watch_sequences")


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else float(f"{v:.9g}")
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return v.isoformat()
    return v


def same_rows(spark_rows, duck_rows) -> tuple[bool, str]:
    a = Counter(tuple(_norm(x) for x in r) for r in spark_rows)
    b = Counter(tuple(_norm(x) for x in r) for r in duck_rows)
    if a == b:
        return True, ""
    only_a = list((a - b).elements())[:5]
    only_b = list((b - a).elements())[:5]
    return False, f"spark-only {only_a} duckdb-only {only_b} (sizes {sum(a.values())} vs {sum(b.values())})"
