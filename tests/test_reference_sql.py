"""Each DuckDB statement in clickstar/operators/sql gives the same rows as its Spark job."""

import math
import os
from collections import Counter

import duckdb
import pytest

from clickstar import jobs
from clickstar.operators.sql import reference_sql

TABLES = ["view_messages", "source_records", "landed_events", "warehouse_views", "warehouse_users",
          "warehouse_devices"]


def normal(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_sql_matches_job(spark, name, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'America/New_York'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    want = Counter(tuple(normal(v) for v in r) for r in con.execute(reference_sql()[name]).fetchall())
    df = getattr(jobs, f"{name}_job")(spark, folder)
    got = Counter(tuple(normal(v) for v in r) for r in df.collect())
    assert got == want
