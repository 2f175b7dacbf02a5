"""Every job against its DuckDB restatement, on the small and the odd tables."""

import pytest

from actionlog.operators.reference_sql import QUERIES
from actionlog.plans import jobs
from compare import duckdb_rows, same_rows

SPARK_NAMES = {"log_records": "log_records_default"}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_duckdb(spark, data_dir, folder, name):
    tables = f"{data_dir}/{folder}"
    df = getattr(jobs, SPARK_NAMES.get(name, name))(spark, tables)
    cols, want = duckdb_rows(tables, QUERIES[name])
    assert df.columns == cols
    ok, msg = same_rows([tuple(r) for r in df.collect()], want)
    assert ok, msg
