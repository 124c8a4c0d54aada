"""Answers to recommendations shown, from a replayed topic and from made-up events."""

import json

import pandas as pd
import pytest

from clickstar import jobs, session
from clickstar.operators import quality
from clickstar.schema import RECORD_SCHEMA
from clickstar.sources.topics import read_record_stream
from clickstar.streaming import responses
from tests.conftest import tables
from tests.test_streaming import state_rows

HALF_HOUR, HOUR = pd.Timedelta(minutes=30), pd.Timedelta(hours=1)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_answers_of_the_replayed_topic_lie_within_bounds(spark, scale):
    got = jobs.recommendation_response_stream_job(spark, tables(scale)).toPandas()
    views = quality.plausible_views(jobs.clean(spark, tables(scale))).toPandas().sort_values("record_time")
    newest_before = views["event_time"].cummax().shift()
    views["on_time"] = ~(views["event_time"] < newest_before - HOUR)
    clicks = views[views["collection"] == "recommendation_click"]
    shown = views[views["collection"] == "recommendation_shown"]
    reported = {}
    for r in got.itertuples():
        reported.setdefault((r.device_id, r.original_id, r.shown_at), []).append(r.clicked_at)
    answered = 0
    for (device, event, at), rows in shown.groupby(["device_id", "original_id", "event_time"], dropna=False):
        event = None if pd.isna(event) else event
        near = clicks[(clicks["device_id"] == device) & clicks["event_time"].between(at, at + HALF_HOUR)]
        on_time = near.loc[near["on_time"], "event_time"].min()
        answers = reported.pop((device, event, at), [])
        assert len(answers) <= len(rows)
        if at < views["event_time"].max() - 3 * HALF_HOUR:
            assert len(answers) >= rows["on_time"].sum()
        for answer in answers:
            allowed = set(near["event_time"])
            if pd.isna(answer):
                assert pd.isna(on_time)
            else:
                assert answer in allowed and not answer > on_time
                answered += 1
    assert not reported and answered > 20


def test_ties_limits_copies_and_wrong_clocks(spark):
    """The events are made up for this test; each list is one micro-batch."""
    offset = iter(range(100))

    def record(event, kind, time, arrived=None, device="d"):
        t = pd.Timestamp(f"2026-03-03 {time}")
        body = {"_id": event, "time_stamp": t.timestamp() * 1000, "device_id": device, "collection": kind}
        seen = pd.Timestamp(f"2026-03-03 {arrived or time}").to_pydatetime()
        return (None, json.dumps(body).encode(), "t", 0, next(offset), seen, 0)
    show, click = "recommendation_shown", "recommendation_click"
    batches = [
        [record("same-time", show, "01:00"), record("c1", click, "01:00"),
         record("to-the-limit", show, "02:10"), record(None, show, "02:09:59"),
         record("clock-ahead", show, "03:30", arrived="02:11"), record("c-ahead", click, "04:15", arrived="02:12"),
         record("other-device", show, "02:10", device="e")],
        [record("c2", click, "02:40"), record("same-time", show, "01:00", arrived="02:41"),
         record("c3", click, "02:50"), record("next-batch", show, "02:45")],
        [record("clock-ahead", show, "03:30", arrived="03:40"), record("next-batch", show, "02:45", arrived="03:41"),
         record("c-ahead", click, "04:15", arrived="04:16"), record("unanswered", show, "04:10", arrived="04:17")],
        [record("v1", "home_view", "05:40", device="f")],
        [record("too-new", show, "05:41", device="f")],
    ]
    work = session.new_work_dir(spark, "answers")
    for batch in batches:
        spark.createDataFrame(batch, RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(f"{work}/topic")
        (responses.recommendation_responses(read_record_stream(spark, f"{work}/topic")).writeStream.format("parquet")
         .option("path", f"{work}/out").option("checkpointLocation", f"{work}/checkpoint")
         .trigger(availableNow=True).start().awaitTermination())
    rows = spark.read.parquet(f"{work}/out").collect()
    got = sorted((str(r["original_id"]), r["device_id"], r["clicked_at"] and f"{r['clicked_at']:%H:%M}") for r in rows)
    assert got == [("None", "d", None), ("next-batch", "d", "02:50"), ("other-device", "e", None),
                   ("same-time", "d", "01:00"), ("to-the-limit", "d", "02:40"), ("unanswered", "d", None)]


def test_devices_of_a_half_hour_share_pieces_of_state(spark):
    """Forty made-up devices are shown something in the same minute."""
    at = pd.Timestamp("2026-03-03 01:00")
    rows = [(None, json.dumps({"_id": f"e{i}", "time_stamp": at.timestamp() * 1000, "device_id": f"d{i}",
                               "collection": "recommendation_shown"}).encode(), "t", 0, i, at.to_pydatetime(), 0) for i in range(40)]
    work = session.new_work_dir(spark, "shared_state")
    spark.createDataFrame(rows, RECORD_SCHEMA).write.parquet(f"{work}/topic")
    assert 0 < state_rows(responses.recommendation_responses(read_record_stream(spark, f"{work}/topic")), work) <= 16
