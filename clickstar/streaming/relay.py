"""The topic relay: copy decodable record values from one topic to another as a stream.

Values are forwarded byte for byte with a NULL key (keys can be kept as an
option).  NULL and non-UTF-8 values are left out and counted through the
query's observed metrics; the checkpoint keeps a restart from relaying records again.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickstar import session
from clickstar.sources.topics import EXTERNAL_TOPIC, LOCAL_TOPIC, KafkaSettings, read_kafka_stream, sink_options

log = logging.getLogger("clickstar.relay")


def relayable(value) -> F.Column:
    return value.isNotNull() & F.is_valid_utf8(value.cast("string"))


def relay_records(records: DataFrame, keep_keys: bool = False) -> DataFrame:
    """(key, value) of every forwardable record; counts of skipped ones are observed."""
    ok = relayable(F.col("value"))
    observed = records.observe("relay", F.count(F.when(ok, 1)).alias("relayed"),
                               F.count(F.when(~ok, 1)).alias("skipped"))
    key = F.col("key") if keep_keys else F.lit(None).cast("binary")
    return observed.filter(ok).select(key.alias("key"), F.col("value"))


def start_relay(records: DataFrame, checkpoint: str, out_topic: str = LOCAL_TOPIC,
                settings: KafkaSettings | None = None, folder: str | None = None,
                keep_keys: bool = False, available_now: bool = False) -> StreamingQuery:
    """Relay to a Kafka topic (durable producer settings) or to a record folder standing in for it."""
    out = relay_records(records, keep_keys)
    if settings is not None:
        writer = out.writeStream.format("kafka").options(**sink_options(settings, out_topic))
    else:
        writer = out.withColumn("topic", F.lit(out_topic)).writeStream.format("parquet").option("path", folder)
    writer = writer.option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def run_relay(spark: SparkSession, source: KafkaSettings, target: KafkaSettings, checkpoint: str,
              in_topic: str = EXTERNAL_TOPIC, out_topic: str = LOCAL_TOPIC) -> None:
    """Production entry point: relay until stopped, then close cleanly."""
    session.configure(spark)
    log.info("relaying %s (%s) to %s (%s)", in_topic, source.redacted(), out_topic, target.redacted())
    query = start_relay(read_kafka_stream(spark, source, in_topic), checkpoint, out_topic, settings=target)
    try:
        query.awaitTermination()
    except KeyboardInterrupt:
        log.info("stopping relay")
    finally:
        query.stop()
