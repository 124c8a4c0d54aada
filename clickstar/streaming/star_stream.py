"""The streaming star load: topic → curated events → five dimensions and the fact per micro-batch.

Each micro-batch goes through :func:`clickstar.plans.loads.load_star_batch`, so a
stream and a backfill build identical tables.  The checkpoint records the
stream position; with the Parquet sink a replayed batch replaces its own output,
so a restart loses nothing and loads nothing twice.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clickstar import session
from clickstar.operators import events
from clickstar.plans.loads import APPEND, load_star_batch
from clickstar.sources.topics import LOCAL_TOPIC, KafkaSettings, read_kafka_stream

log = logging.getLogger("clickstar.stream")

TRIGGER_INTERVAL = "30 seconds"


def start_star_stream(records: DataFrame, sink, checkpoint: str, trigger_interval: str | None = TRIGGER_INTERVAL,
                      mode: str = APPEND, stored: dict | None = None, query_name: str | None = None) -> StreamingQuery:
    """Start the star load over a stream of topic records.

    ``trigger_interval=None`` drains what is available and stops (backfill or
    test); otherwise a processing-time trigger fires every interval.  A failed
    write stops the query with its error.
    """
    curated = events.curated_events(records)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        load_star_batch(batch, batch_id, sink, mode=mode, stored=stored)

    writer = (curated.writeStream.foreachBatch(per_batch).outputMode("append")
              .option("checkpointLocation", checkpoint))
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if trigger_interval is None else writer.trigger(
        processingTime=trigger_interval)
    return writer.start()


def run_star_stream(spark: SparkSession, settings: KafkaSettings, sink, checkpoint: str,
                    topic: str = LOCAL_TOPIC, max_offsets_per_trigger: int | None = None) -> None:
    """Production entry point: stream the local topic into the star and block until it ends."""
    session.configure(spark)
    log.info("streaming %s with %s", topic, settings.redacted())
    records = read_kafka_stream(spark, settings, topic, max_offsets_per_trigger)
    start_star_stream(records, sink, checkpoint).awaitTermination()
