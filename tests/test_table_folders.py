"""Streams over tables that are stored as folders of several files."""

import pytest

from clickstar import jobs, session
from clickstar.schema import RECORD_SCHEMA
from tests.test_streaming import T0, event


@pytest.fixture(scope="module")
def folders(spark):
    """Two topics of six made-up events each, in three files, and a user table."""
    path = session.new_work_dir(spark, "folders")
    records = spark.createDataFrame([(None, event(f"e{i}", i, user=str(i % 4)), "t", 0, i, T0, 0) for i in range(6)], RECORD_SCHEMA)
    for name in ("view_messages", "source_records"):
        records.repartition(3).write.parquet(jobs.table_path(path, name))
    users = spark.createDataFrame([(1, "u1@example.com")], "user_id int, email_address string")
    users.write.parquet(jobs.table_path(path, "warehouse_users"))
    return path


def test_star_stream_loads_every_file_of_a_folder(spark, folders):
    got, want = jobs.star_stream_load_job(spark, folders), jobs.fact_view_job(spark, folders)
    assert sorted(r["view_id"] for r in got.collect()) == sorted(r["view_id"] for r in want.collect())
    assert got.count() == jobs.kafka_source_job(spark, folders).count() == 6


def test_user_upsert_sees_every_file_of_a_folder(spark, folders):
    got = jobs.stream_dim_upsert_job(spark, folders).collect()
    assert sorted(r["email_address"] for r in got) == ["u0@example.com", "u2@example.com", "u3@example.com"]


def test_relay_copies_every_file_of_a_folder(spark, folders):
    want = sorted(r["value"] for r in jobs.source_records(spark, folders).collect())
    assert sorted(r["value"] for r in jobs.topic_relay_job(spark, folders).collect()) == want
    assert jobs.relay_to_star_job(spark, folders).count() == len(want) == 6
