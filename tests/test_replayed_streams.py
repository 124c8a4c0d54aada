"""Streams over a replayed topic: what they must emit, given which records come too late."""

import json
from collections import Counter

import pandas as pd

from clickstar import jobs, session
from clickstar.operators import events
from clickstar.schema import RECORD_SCHEMA
from clickstar.sources.topics import read_record_stream
from clickstar.streaming import windows
from tests.rules import surrogate_key


def _on_time(df, delay):
    """Rows whose event time is at most ``delay`` before the max event time of earlier-recorded rows."""
    df = df.sort_values("record_time").reset_index(drop=True)
    prev_max = []
    best = None
    last_time, pending = None, None
    for t, rt in zip(df["event_time"], df["record_time"]):
        if rt != last_time:
            if pending is not None:
                best = pending if best is None else max(best, pending)
            last_time, pending = rt, None
        prev_max.append(best)
        pending = t if pending is None else max(pending, t)
    df["on_time"] = [pm is None or t >= pm - delay for t, pm in zip(df["event_time"], prev_max)]
    return df


def test_windowed_counts_lie_within_bounds(spark, sf01):
    got = jobs.windowed_view_counts_stream_job(spark, sf01).toPandas()
    v = jobs.clean(spark, sf01).toPandas()
    v = v[v["event_time"].notna() & v["store_id"].notna()]
    v = v[(v["event_time"] >= pd.Timestamp("2000-01-01")) & (v["event_time"] <= v["record_time"] + pd.Timedelta(minutes=5))]
    v = _on_time(v, pd.Timedelta(hours=1))
    v["store"] = v["store_id"].map(surrogate_key)
    v["window_start"] = v["event_time"].dt.floor("10min")
    all_rows = v.groupby(["window_start", "store"]).size().to_dict()
    on_time = v[v["on_time"]].groupby(["window_start", "store"]).size().to_dict()
    emitted = {(r.window_start, r.store_id): r.views for r in got.itertuples()}
    assert len(emitted) == len(got)
    for k, n in emitted.items():
        assert on_time.get(k, 0) <= n <= all_rows[k]
    last = v["event_time"].max()
    for k in on_time:
        if k[0] + pd.Timedelta(minutes=10) <= last - pd.Timedelta(hours=1):
            assert k in emitted


def test_streaming_dedup_bounds(spark, sf01):
    got = jobs.streaming_dedup_job(spark, sf01).toPandas()
    recs = jobs.view_messages(spark, sf01)
    cur = events.curated_events(events.accepted_object_records(recs),
                                keep=("topic", "partition", "offset", "timestamp")).toPandas()
    cur = cur.drop_duplicates(subset=["topic", "partition", "offset"]).rename(columns={"timestamp": "record_time"})
    cur = _on_time(cur[cur["event_time"].notna()], pd.Timedelta(days=3))
    counts = Counter(got["original_id"].dropna())
    assert all(n == 1 for n in counts.values())
    for oid, g in cur[cur["original_id"].notna()].groupby("original_id"):
        if g["on_time"].any():
            assert counts[oid] == 1
    null_ids = cur[cur["original_id"].isna()]
    assert null_ids["on_time"].sum() <= got["original_id"].isna().sum() <= len(null_ids)


def test_the_first_of_two_copies_in_one_batch_stays(spark):
    """Copies share a micro-batch, the later one first in the file; a third comes in the next batch."""
    def record(offset, minute, event="a" * 24):
        body = json.dumps({"_id": event, "time_stamp": 1772500000000.0, "device_id": f"d{offset}"}).encode()
        return (None, body, "t", 0, offset, pd.Timestamp(f"2026-03-03 02:{minute:02}:00").to_pydatetime(), 0)
    work = session.new_work_dir(spark, "first_copy")

    def drain():
        (windows.dedup_stream(read_record_stream(spark, f"{work}/topic")).writeStream.format("parquet").option("path", f"{work}/out")
         .option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start().awaitTermination())
    for batch in ([record(9, 30), record(4, 20), record(5, 20), record(6, 40, "b" * 24)], [record(10, 50), record(11, 55, "c" * 24)]):
        spark.createDataFrame(batch, RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(f"{work}/topic")
        drain()
    assert sorted(r["device_id"] for r in spark.read.parquet(f"{work}/out").collect()) == ["d11", "d4", "d6"]
