"""Stateful stream operators: windowed view counts, re-delivery dedup, dimension upsert.

State is bounded by event-time watermarks; the user dimension upsert keeps its
state in the stored table instead of in the stream.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState

from clickstar.functions.keys import surrogate_key
from clickstar.operators import events, star
from clickstar.plans.loads import write_counted

WINDOW = "10 minutes"
WINDOW_WATERMARK = "1 hour"
DEDUP_WATERMARK = "3 days"


def streamed_views(records: DataFrame) -> DataFrame:
    """Curated accepted-object events of a record stream, with record time and a dedup key.

    The key is the event id, or the record position for events without one, so
    identical repeated records also collapse.
    """
    keep = ("topic", "partition", "offset", "timestamp")
    curated = events.curated_events(events.accepted_object_records(records), keep=keep)
    key = F.coalesce(F.col("original_id"),
                     F.concat_ws(":", F.lit("@"), F.col("topic"), F.col("partition").cast("string"),
                                 F.col("offset").cast("string")))
    return curated.withColumnRenamed("timestamp", "record_time").withColumn("_dedup_key", key)


def windowed_view_counts(records: DataFrame) -> DataFrame:
    """10-minute view counts per store with a one-hour watermark (append mode).

    Events without time or store, and times that cannot be right (before 2000 or
    over five minutes ahead of arrival), are left out; re-deliveries are dropped
    within the watermark.

    An event ahead of its arrival is remembered until its copies are dropped too,
    at a time before its arrival, so that a wrong clock does not move the watermark.
    """
    t, slack = F.col("event_time"), F.expr("INTERVAL 5 MINUTES")
    ahead = t > F.col("record_time") + slack
    views = (streamed_views(records)
             .filter(t.isNotNull() & F.col("store_id").isNotNull()
                     & (t >= F.lit("2000-01-01 00:00:00").cast("timestamp")))
             .withColumn("_ahead", F.coalesce(ahead, F.lit(True)))
             .withColumn("_seen", F.when(ahead, F.col("record_time") - slack).otherwise(t))
             .withWatermark("_seen", WINDOW_WATERMARK)
             .dropDuplicatesWithinWatermark(["_dedup_key"])
             .filter("NOT _ahead"))
    counts = views.groupBy(F.window("_seen", WINDOW).alias("w"),
                           surrogate_key(F.col("store_id")).alias("store_id")).agg(F.count(F.lit(1)).alias("views"))
    return counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                         "store_id", "views")


_DEDUP_COLUMNS = "original_id string, event_time timestamp, product_id string, device_id string, record_time timestamp"


# Ids are dealt to this many pieces of state, since a call of the stateful function costs far more than an id.
DEDUP_PIECES = 4096


def _first_copies(remember: pd.Timedelta):
    """Stateful function that lets each id's first record pass and drops others while the id is remembered.

    Copies may share a micro-batch, in any order, so the earliest record of the batch passes.
    A piece of state holds its ids with the times until which they are remembered.
    """
    def run(key: tuple, copies: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        known = dict(zip(*state.get)) if state.exists else {}
        if not state.hasTimedOut:
            rows = pd.concat(copies).sort_values(["record_time", "partition", "offset"]).drop_duplicates("_dedup_key")
            first = rows[[k not in known for k in rows["_dedup_key"]]]
            until = (first["event_time"] + remember).dt.as_unit("ms").astype("int64")
            known.update(zip(first["_dedup_key"], until.tolist()))
            if len(first):
                yield first.drop(columns=["_dedup_key", "_piece", "partition", "offset"])
        passed = state.getCurrentWatermarkMs()
        known = {k: t for k, t in known.items() if t >= passed}
        if known:
            state.update((list(known), list(known.values())))
            state.setTimeoutTimestamp(max(*known.values(), passed + 1))
        elif state.exists:
            state.remove()
    return run


def dedup_stream(records: DataFrame, watermark: str = DEDUP_WATERMARK) -> DataFrame:
    """Timed events with re-delivered copies dropped while their id is remembered.

    An id is remembered until the watermark has passed its event time by ``watermark`` again.
    """
    views = streamed_views(records).filter(F.col("event_time").isNotNull())
    columns = [c.split()[0] for c in _DEDUP_COLUMNS.split(", ")]
    piece = F.pmod(F.xxhash64("_dedup_key"), F.lit(DEDUP_PIECES)).alias("_piece")
    return (views.select(*columns, "partition", "offset", "_dedup_key", piece).withWatermark("event_time", watermark)
            .groupBy("_piece")
            .applyInPandasWithState(_first_copies(pd.Timedelta(watermark)), _DEDUP_COLUMNS,
                                    "ids array<string>, until array<bigint>", "append", "EventTimeTimeout"))


def upsert_user_batch(batch: DataFrame, batch_id: int, sink, initial: DataFrame) -> int:
    """Append the batch's users whose key is not stored yet; return rows appended.

    Stored = the initial table plus rows appended by earlier batches; the
    batch's own earlier output (if it is being replayed) is not counted as
    stored, and rewriting its folder replaces it.
    """
    dims = star.build_star(batch)
    stored = initial.select("user_id")
    if sink.exists("dim_user"):
        stored = stored.unionByName(sink.read(batch.sparkSession, "dim_user", before_batch=batch_id).select("user_id"))
    new_rows = star.new_dimension_rows(dims["dim_user"], stored, "user_id")
    return write_counted(new_rows, lambda d: sink.write("dim_user", d, batch_id), "dim_user")


def start_user_upsert(records: DataFrame, sink, initial: DataFrame, checkpoint: str, available_now: bool = True):
    curated = events.curated_events(records)
    writer = (curated.writeStream
              .foreachBatch(lambda b, i: upsert_user_batch(b, i, sink, initial))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
