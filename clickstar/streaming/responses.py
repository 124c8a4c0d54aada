"""What became of each recommendation shown: the shopper's next click on one, or none.

Events are dealt to half hours, so that a busy device is many small pieces of state, and a half
hour's devices to a few pieces, since a call of the stateful function costs far more than an event.
A click goes to its own half hour and the one before, since it answers showings up to 30 minutes
old. A piece of state holds open showings and the clicks that can still answer one.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState

from clickstar.operators.quality import time_anomaly
from clickstar.streaming.windows import streamed_views

WATERMARK = "3600001 milliseconds"  # an event exactly one hour behind is still on time
ANSWER_MICROS = 30 * 60 * 1_000_000
SHOWN, CLICKED, AHEAD = "recommendation_shown", "recommendation_click", "ahead_of_arrival"

PIECES = 16  # of a half hour

_STATE = "devices array<string>, event_keys array<string>, original_ids array<string>, kinds array<string>, times array<bigint>"
_ANSWERS = "device_id string, original_id string, shown_micros bigint, clicked_micros bigint"


def first_answer(clicks: list[int], shown: int) -> int | None:
    """The first of the sorted ``clicks`` from ``shown`` up to and including 30 minutes later."""
    i = bisect_left(clicks, shown)
    return clicks[i] if i < len(clicks) and clicks[i] <= shown + ANSWER_MICROS else None


def _close_showings(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Take in events of a half hour; emit the showings that no on-time click can answer any more."""
    events = {(d, k): (i, kind, t) for d, k, i, kind, t in zip(*state.get)} if state.exists else {}
    for rows in batches:
        for d, k, i, kind, t in zip(rows["device_id"], rows["event_key"], rows["original_id"], rows["kind"], rows["time"]):
            if (d, k) not in events or kind == AHEAD:
                events[d, k] = (i, kind, int(t))
    passed = (state.getCurrentWatermarkMs() + 1) * 1000
    clicks = defaultdict(list)
    for t, d in sorted((t, d) for (d, _), (_, kind, t) in events.items() if kind == CLICKED):
        clicks[d].append(t)
    closed = [(d, i, t, first_answer(clicks[d], t)) for (d, _), (i, kind, t) in events.items()
              if kind == SHOWN and t + ANSWER_MICROS < passed]
    open_since = min((t for _, kind, t in events.values() if kind == SHOWN and t + ANSWER_MICROS >= passed), default=None)
    needed_from = passed if open_since is None else min(open_since, passed)
    kept = {k: e for k, e in events.items()
            if (e[2] + ANSWER_MICROS >= passed if e[1] == SHOWN else e[2] >= needed_from)}
    if kept:
        state.update(tuple(list(column) for column in (*zip(*kept), *zip(*kept.values()))))
        due = max(t for _, _, t in kept.values()) if open_since is None else open_since + ANSWER_MICROS
        state.setTimeoutTimestamp(max(due // 1000 - 1, state.getCurrentWatermarkMs(), 1))
    elif state.exists:
        state.remove()
    if closed:
        out = pd.DataFrame(closed, columns=["device_id", "original_id", "shown_micros", "clicked_micros"])
        yield out.astype({"shown_micros": "Int64", "clicked_micros": "Int64"})


def recommendation_responses(records: DataFrame) -> DataFrame:
    """One row per recommendation shown: when, and the device's first click on any within 30 minutes.

    A showing is reported once events an hour newer than its last possible answer have arrived.
    Every event of a known device at a possible time moves the watermark, whatever its kind.
    Re-delivered copies carry the device and time of their event, so they meet it in its state.
    An event whose first copy came over 5 minutes ahead of its time is left out with all its copies:
    it has no watermark time, so it is never late and does not move the watermark, and it is
    remembered until its time has passed.
    """
    anomaly = time_anomaly()
    views = (streamed_views(records)
             .filter(F.col("event_time").isNotNull() & F.col("device_id").isNotNull()
                     & (F.coalesce(anomaly, F.lit("")) != "before_2000"))
             .select("device_id", "original_id", F.col("_dedup_key").alias("event_key"), "collection", "event_time",
                     F.when(anomaly.isNull(), F.col("event_time")).alias("seen"))
             .withWatermark("seen", WATERMARK))
    # The half hours depend on the watermark's column, so that no other event is filtered out before it.
    time = F.unix_micros(F.coalesce("seen", "event_time"))
    half_hour = F.floor(time / F.lit(ANSWER_MICROS))
    half_hours = (F.when(F.col("collection") == SHOWN, F.array(half_hour))
                  .when(F.col("collection") == CLICKED, F.array(half_hour - 1, half_hour)))
    kind = F.when(F.col("seen").isNull(), F.lit(AHEAD)).otherwise(F.col("collection"))
    piece = F.pmod(F.xxhash64("device_id"), F.lit(PIECES))
    dealt = views.select("device_id", F.explode(half_hours).alias("half_hour"), piece.alias("piece"), "event_key", "original_id",
                         kind.alias("kind"), time.alias("time"), "seen")
    return (dealt.groupBy("half_hour", "piece")
            .applyInPandasWithState(_close_showings, _ANSWERS, _STATE, "append", "EventTimeTimeout")
            .select("device_id", "original_id", F.timestamp_micros("shown_micros").alias("shown_at"),
                    F.timestamp_micros("clicked_micros").alias("clicked_at")))
