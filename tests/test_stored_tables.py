"""Stored reports, repaired dimensions, database loads and programs, each run again or cut short."""

import json
import os
import uuid
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from clickstar import jobs, programs, session
from clickstar.operators import events, star, traffic, warehouse
from clickstar.plans import loads, repair
from clickstar.plans.reports import REPORTS, ReportStore
from clickstar.schema import RECORD_SCHEMA
from clickstar.sources.sinks import ParquetStarSink


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def files(folder):
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(folder) for f in names
            if f.startswith("part-")}


@pytest.fixture(scope="module")
def records(spark):
    """Local-topic records made up for the test: late events, a re-delivery, a NULL time, a broken payload."""
    def record(offset, at, event, day, **fields):
        body = {"_id": event, "time_stamp": day and datetime.fromisoformat(day + "T10:00:00+00:00").timestamp() * 1000,
                "device_id": "d1", "store_id": "3", "product_id": "7", "user_agent": "Firefox/9", "ip": "1.1.1.1"} | fields
        return (None, json.dumps(body).encode(), "t", 0, offset, datetime.fromisoformat(at), 0)
    rows = [record(1, "2026-03-10 11:00", "e1", "2026-03-10"), record(2, "2026-03-11 11:00", "e2", "2026-03-11"),
            record(3, "2026-03-12 11:00", "e3", "2026-03-12", user_id_db="5"), record(4, "2026-03-12 12:00", None, None),
            record(5, "2026-03-13 11:00", "e1", "2026-03-10"), record(6, "2026-03-13 11:00", "e6", "2026-03-11", device_id="d2"),
            record(7, "2026-03-13 11:00", "e7", "2026-03-13"), record(8, "2026-03-13 12:00", None, "2026-03-13", product_id=None),
            (None, b"{broken", "t", 0, 9, datetime(2026, 3, 13, 12), 0)]
    return spark.createDataFrame([*rows, rows[7]], RECORD_SCHEMA)


def test_late_events_change_only_their_days(spark, records):
    store, whole = (ReportStore(spark, session.new_work_dir(spark, "reports")) for _ in range(2))
    new = F.col("timestamp") >= F.lit("2026-03-13").cast("timestamp")
    store.build(records.filter(~new))
    before = {name: files(store.path(name)) for name in REPORTS}
    days = store.restate(records.filter(new), 1)
    assert [str(d) for d in days] == ["2026-03-11", "2026-03-13"]
    whole.build(records)
    assert bag(store.rows()) == bag(whole.rows()) and sum(bag(store.rows()).values()) == store.rows().select("report", "event_date", "item").distinct().count()
    assert bag(store.views().drop("batch_id")) == bag(whole.views().drop("batch_id"))
    for name, old in before.items():
        now = files(store.path(name))
        assert all(now.get(f) == t for f, t in old.items() if "2026-03-11" not in f) and not any(f in now for f in old if "2026-03-11" in f)
    # Once more, as after a failure, and a batch of nothing but re-deliveries.
    assert store.restate(records.filter(new), 1) == days and store.restate(records.filter(new), 2) == []
    assert bag(store.rows()) == bag(whole.rows())
    assert {r["event_date"] for r in store.rows(days).select("event_date").distinct().collect()} == set(days)


def test_daily_reports_equal_their_queries_after_a_rerun(spark, sf01):
    store = ReportStore(spark, session.new_work_dir(spark, "reports"))
    records = jobs.view_messages(spark, sf01)
    store.build(records)
    store.build(records)
    views = session.stored(events.clean_views(records), "views")
    for name in REPORTS:
        expected = getattr(traffic, name)(views)
        assert bag(store.report(name).select(*expected.columns)) == bag(expected)


def test_repair_restores_lost_rows_once(spark, sf01):
    records = jobs.view_messages(spark, sf01)
    facts = star.build_star(events.curated_events(events.split_messages(records)[0]))["fact_view"].limit(200)
    facts = facts.unionByName(facts.limit(1).withColumn("user_id", F.lit(123456789)))
    sink = ParquetStarSink(session.new_work_dir(spark, "repair"))
    users, devices = (jobs.warehouse(spark, sf01, n) for n in ("users", "devices"))
    for table, df in (("fact_view", jobs.warehouse(spark, sf01, "views").unionByName(facts)), ("dim_user", users), ("dim_device", devices)):
        sink.write(table, df, 0)
    stored = [sink.read(spark, t) for t in ("fact_view", "dim_user", "dim_device")]
    orphans = {(r[0], r[1]) for r in warehouse.fact_orphans(*stored).collect()}
    rows = repair.repair_dimensions(sink, records, 1).collect()
    assert len(rows) == len(orphans) and {(r[0], r[1]) for r in rows} == orphans and {r["recovered"] for r in rows} == {True, False}
    assert all(r["recovered"] or set(r[3:]) == {None} for r in rows)
    now = [sink.read(spark, t) for t in ("fact_view", "dim_user", "dim_device")]
    assert warehouse.fact_orphans(*now).isEmpty() and repair.repair_dimensions(sink, records, 2).isEmpty()
    assert bag(users) - bag(now[1]) == Counter()


def test_programs_go_on_where_they_stopped(spark, records, tmp_path):
    work = session.new_work_dir(spark, "programs")
    settings = {"relay": {"source": {"folder": f"{work}/external"}, "target": {"folder": f"{work}/local"}, "checkpoint": f"{work}/a", "drain": True},
                "star": {"source": {"folder": f"{work}/local"}, "sink": {"parquet": f"{work}/star"}, "checkpoint": f"{work}/b", "drain": True}}
    odd = spark.createDataFrame([(None, v, "t", 0, i, datetime(2026, 3, 14), 0) for i, v in enumerate([None, b"\xff", b"", b"{'_id': 'q'}"])],
                                records.schema)
    for part, order in ((records.filter("offset < 4"), ["relay", "relay", "star"]), (records.filter("offset >= 4").union(odd), ["relay", "star", "star"])):
        part.write.mode("append").parquet(f"{work}/external")
        for name in order:
            path = tmp_path / f"{name}.json"
            path.write_text(json.dumps(settings[name]))
            programs.main([name, str(path)])
    relayed = records.union(odd).filter("value IS NOT NULL AND is_valid_utf8(CAST(value AS STRING))")
    expected = star.build_star(events.curated_events(relayed))["fact_view"]
    assert bag(ParquetStarSink(f"{work}/star").read(spark, "fact_view")) == bag(expected) and expected.count() == 12
    assert spark.read.parquet(f"{work}/local").filter("key IS NOT NULL").isEmpty()


def test_passwords_come_from_the_environment(monkeypatch):
    monkeypatch.setenv("DATABASE_PASSWORD", "made-up")
    sink = programs.star_sink({"jdbc": {"url": "jdbc:x", "user": "u", "password_env": "DATABASE_PASSWORD"}})
    assert sink.target.options()["password"] == "made-up" and "made-up" not in repr(sink.target)


def test_names_come_from_the_latest_change(spark):
    changes = [(1, "product", "7", "old", 1), (2, "product", " 7.0 ", " new é ", 2), (3, "product", "7", " ", 3), (5, "store", "7", "shop", 9),
               (4, "product", "8", "b", 2), (6, "product", "8", "a", 2), (7, "product", None, "none", 2), (8, "product", "99", "unused", 2)]
    catalog = spark.createDataFrame([(*c[:4], datetime(2026, 3, c[4])) for c in changes],
                                    "change_id long, kind string, item_id string, item_name string, changed_at timestamp")
    dim = spark.createDataFrame([(7, None), (8, None), (42, None)], "product_id int, product_name string")
    assert bag(star.named_dimension(dim, catalog, "product")) == Counter([(7, "new é"), (8, "a"), (42, None)])
