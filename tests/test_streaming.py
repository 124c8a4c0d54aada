import datetime as dt
import json
import os
import tempfile
import time

from clickstar.schema import RECORD_SCHEMA
from clickstar.sources.sinks import ParquetStarSink
from clickstar.sources.topics import read_record_stream
from clickstar.streaming import windows

T0 = dt.datetime(2026, 3, 2, 10, 0)


def event(oid, minutes, store="3", device="d1", user=None):
    """A made-up view event payload."""
    t = T0 + dt.timedelta(minutes=minutes)
    ms = (t - dt.datetime(1970, 1, 1)).total_seconds() * 1000
    return json.dumps({"_id": oid, "time_stamp": ms, "store_id": store, "device_id": device, "user_id_db": user,
                       "email_address": None if user is None else f"u{user}@example.com",
                       "collection": "product_detail_view", "product_id": "100"}).encode()


def write_batches(spark, folder, batches):
    """One file per batch, oldest first; record time is the arrival minute given."""
    offset = 0
    for i, batch in enumerate(batches):
        rows = []
        for arrival, payload in batch:
            rows.append((None, payload, "data-output-topic", 0, offset, T0 + dt.timedelta(minutes=arrival), 0))
            offset += 1
        spark.createDataFrame(rows, RECORD_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, f"b={i:03d}"))
        time.sleep(0.05)


def run(df, work, name):
    q = (df.writeStream.format("parquet").outputMode("append").option("path", f"{work}/{name}")
         .option("checkpointLocation", f"{work}/{name}_cp").trigger(availableNow=True).start())
    q.awaitTermination()


def test_windowed_counts_drop_late_rows_and_copies(spark):
    work = tempfile.mkdtemp()
    write_batches(spark, f"{work}/topic", [
        [(1, event("a", 1)), (2, event("b", 2)), (13, event("c", 12, store="4"))],
        [(125, event("d", 125)), (126, event("a", 1))],          # watermark passes 11:00; "a" is re-delivered
        [(130, event("e", 5)), (201, event("f", 200))],           # "e" is more than an hour late
        [(401, event("g", 400))],
    ])
    stream = read_record_stream(spark, f"{work}/topic", max_files_per_trigger=1)
    run(windows.windowed_view_counts(stream), work, "out")
    got = {(r.window_start, r.store_id): r.views for r in spark.read.parquet(f"{work}/out").collect()}
    # a and b are on time; the late e may or may not count; the copy of a never does
    assert got[(T0, 3)] in (2, 3)
    assert got[(T0 + dt.timedelta(minutes=10), 4)] == 1
    assert got[(T0 + dt.timedelta(minutes=120), 3)] == 1
    assert got[(T0 + dt.timedelta(minutes=200), 3)] == 1
    assert (T0 + dt.timedelta(minutes=400), 3) not in got


def test_copy_of_an_event_ahead_of_its_arrival_is_not_counted(spark):
    work = tempfile.mkdtemp()
    write_batches(spark, f"{work}/topic", [
        [(1, event("a", 30)), (2, event("b", 2))],
        [(31, event("a", 30)), (32, event("c", 32))],            # by now "a" could be right
        [(401, event("d", 400))],
    ])
    stream = read_record_stream(spark, f"{work}/topic", max_files_per_trigger=1)
    run(windows.windowed_view_counts(stream), work, "out")
    got = {r.window_start: r.views for r in spark.read.parquet(f"{work}/out").collect()}
    assert got == {T0: 1, T0 + dt.timedelta(minutes=30): 1}


def test_dedup_stream_keeps_first_copy(spark):
    work = tempfile.mkdtemp()
    write_batches(spark, f"{work}/topic", [
        [(1, event("a", 1)), (2, event(None, 2)), (2, event(None, 2))],
        [(60, event("a", 1)), (61, event("b", 61))],
    ])
    stream = read_record_stream(spark, f"{work}/topic", max_files_per_trigger=1)
    run(windows.dedup_stream(stream), work, "out")
    rows = spark.read.parquet(f"{work}/out").collect()
    ids = sorted((r.original_id or "") for r in rows)
    assert ids == ["", "", "a", "b"]
    first_a = [r for r in rows if r.original_id == "a"][0]
    assert first_a.record_time == T0 + dt.timedelta(minutes=1)


def test_user_upsert_uses_stored_table_and_replays_cleanly(spark):
    from clickstar.operators import events
    work = tempfile.mkdtemp()
    sink = ParquetStarSink(work)
    initial = spark.createDataFrame([(1, "u1@example.com")], "user_id int, email_address string")
    recs = spark.createDataFrame(
        [(None, event(f"x{u}", u, user=str(u)), "t", 0, u, T0, 0) for u in (1, 2, 3)], RECORD_SCHEMA)
    batch = events.curated_events(recs)
    assert windows.upsert_user_batch(batch, 0, sink, initial) == 2
    assert windows.upsert_user_batch(batch, 0, sink, initial) == 2      # a replay replaces its own output
    assert windows.upsert_user_batch(batch, 1, sink, initial) == 0
    stored = sorted(r.user_id for r in sink.read(spark, "dim_user").collect())
    assert stored == [2, 3]


def state_rows(df, work):
    """Pieces of state that a stream holds once it has read everything."""
    q = (df.writeStream.format("parquet").option("path", f"{work}/out").option("checkpointLocation", f"{work}/cp")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return max(p["stateOperators"][0]["numRowsTotal"] for p in q.recentProgress if p["stateOperators"])


def test_ids_share_pieces_of_state(spark, monkeypatch):
    monkeypatch.setattr(windows, "DEDUP_PIECES", 3, raising=False)
    work = tempfile.mkdtemp()
    write_batches(spark, f"{work}/topic", [[(i, event(f"e{i % 30}", i % 30)) for i in range(60)]])
    assert state_rows(windows.dedup_stream(read_record_stream(spark, f"{work}/topic")), work) <= 3
    assert sorted(r.original_id for r in spark.read.parquet(f"{work}/out").collect()) == sorted(f"e{i}" for i in range(30))
