"""Message topics: Kafka settings, streaming reads and record-shaped file stand-ins.

A topic export has the columns Spark's Kafka source yields (``RECORD_SCHEMA``), so
the same transformations run on a live topic, on a stream of export files and on
a batch read of an export.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from clickstar.schema import RECORD_COLUMNS, RECORD_SCHEMA

# Topic names the shop uses: the external feed and the relay's local copy.
EXTERNAL_TOPIC = "product_view"
LOCAL_TOPIC = "data-output-topic"

_MASK = "****"


def _jaas_quote(value: str) -> str:
    return '"' + value.replace("\\", "\\\\").replace('"', '\\"') + '"'


@dataclasses.dataclass(frozen=True)
class KafkaSettings:
    """Connection and security settings of one Kafka cluster.

    SASL options are added only for ``SASL_*`` protocols; login values are
    escaped inside the JAAS line, and the password never shows in ``repr`` or
    in :meth:`redacted`.
    """

    bootstrap_servers: str
    security_protocol: str = "PLAINTEXT"
    sasl_mechanism: str = "PLAIN"
    username: str | None = None
    password: str | None = dataclasses.field(default=None, repr=False)

    def client_options(self) -> dict[str, str]:
        opts = {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "kafka.security.protocol": self.security_protocol,
        }
        if self.security_protocol.upper().startswith("SASL_"):
            opts["kafka.sasl.mechanism"] = self.sasl_mechanism
            opts["kafka.sasl.jaas.config"] = (
                "org.apache.kafka.common.security.plain.PlainLoginModule required "
                f"username={_jaas_quote(self.username or '')} "
                f"password={_jaas_quote(self.password or '')};"
            )
        return opts

    def redacted(self) -> dict[str, str]:
        """Client options safe to log: the JAAS line is masked."""
        opts = self.client_options()
        if "kafka.sasl.jaas.config" in opts:
            opts["kafka.sasl.jaas.config"] = _MASK
        return opts

    def __str__(self) -> str:
        return f"KafkaSettings({self.redacted()})"


# Readers see only records of committed transactions unless told otherwise.
READ_COMMITTED = "read_committed"


def source_options(settings: KafkaSettings, topic: str, max_offsets_per_trigger: int | None = None,
                   isolation_level: str = READ_COMMITTED) -> dict[str, str]:
    """Options of a topic read from its earliest offset that tolerates lost offsets."""
    opts = settings.client_options()
    opts.update({"subscribe": topic, "startingOffsets": "earliest", "failOnDataLoss": "false",
                 "kafka.isolation.level": isolation_level})
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(int(max_offsets_per_trigger))
    return opts


# Durable producer: all acks, retries, idempotence and snappy compression.
PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.retries": "3",
    "kafka.enable.idempotence": "true",
    "kafka.compression.type": "snappy",
}


def sink_options(settings: KafkaSettings, topic: str) -> dict[str, str]:
    """Options of a durable write to ``topic``."""
    opts = settings.client_options()
    opts.update(PRODUCER_OPTIONS)
    opts["topic"] = topic
    return opts


def read_kafka_stream(spark: SparkSession, settings: KafkaSettings, topic: str, max_offsets_per_trigger: int | None = None,
                      isolation_level: str = READ_COMMITTED) -> DataFrame:
    """Stream a live topic from its earliest record with the record schema."""
    return (spark.readStream.format("kafka")
            .options(**source_options(settings, topic, max_offsets_per_trigger, isolation_level)).load())


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of a record-shaped topic export (Parquet) with the record schema."""
    return spark.read.schema(RECORD_SCHEMA).parquet(path).select(*RECORD_COLUMNS)


def read_record_stream(spark: SparkSession, folder: str, glob: str | None = None,
                       max_files_per_trigger: int | None = None,
                       options: Mapping[str, str] | None = None) -> DataFrame:
    """Stream record-shaped Parquet files of a folder, as a stand-in for a topic.

    New files are picked up in arrival order; ``max_files_per_trigger`` bounds a
    micro-batch the way ``maxOffsetsPerTrigger`` does for Kafka.
    """
    reader = spark.readStream.schema(RECORD_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(int(max_files_per_trigger)))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.parquet(folder).select(*RECORD_COLUMNS)
