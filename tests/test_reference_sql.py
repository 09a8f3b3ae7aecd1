"""Each table job equals its DuckDB statement on the smallest data folder."""

import math
import os

import duckdb
import pytest

from strandworks.plans import jobs, reference_sql

NAMES = sorted(reference_sql.ALL)


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _sorted(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("name", NAMES)
def test_job_equals_statement(spark, data_root, name):
    folder = os.path.join(data_root, "sf0.001")
    con = duckdb.connect()
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(folder, f)}')")
    rel = con.sql(reference_sql.ALL[name])
    want = rel.fetchall()
    got = getattr(jobs, name)(spark, folder).collect()
    assert _sorted(tuple(r[c] for c in rel.columns) for r in got) == _sorted(want)
