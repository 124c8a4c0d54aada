"""Star-table sinks: Parquet folders replaced per batch, or JDBC appends; and topic sinks."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstar.schema import DIMENSION_KEYS
from clickstar.sources.jdbc import JdbcTarget
from clickstar.sources.topics import KafkaSettings, sink_options


def replace_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write a batch as partition ``batch_id=N`` of the table at ``path``.

    Only that batch's partition is replaced, also by no rows at all, so a replayed
    or rerun batch never duplicates or leaves rows and other batches stay.
    """
    df.write.mode("overwrite").parquet(f"{path}/batch_id={int(batch_id)}")


class ParquetStarSink:
    """One Parquet table per star table, partitioned by batch id.

    Writing a batch replaces that batch's partition, so a replayed or rerun
    batch never duplicates rows; readers see the union of all batches.
    """

    def __init__(self, root: str):
        self.root = root

    def path(self, table: str) -> str:
        return os.path.join(self.root, table)

    def write(self, table: str, df: DataFrame, batch_id: int) -> None:
        replace_batch(df, self.path(table), batch_id)

    def read(self, spark: SparkSession, table: str, before_batch: int | None = None) -> DataFrame:
        df = spark.read.parquet(self.path(table))
        if before_batch is not None:
            df = df.filter(df["batch_id"] < before_batch)
        return df.drop("batch_id")

    def exists(self, table: str) -> bool:
        context = SparkSession.active().sparkContext
        path = context._jvm.org.apache.hadoop.fs.Path(self.path(table))
        return path.getFileSystem(context._jsc.hadoopConfiguration()).exists(path)


class JdbcStarSink:
    """Appends each table to a database table of the same name (at-least-once).

    A database does not tell batches apart, so a batch that is loaded again after a
    failure finds the dimension rows it wrote before as stored.
    """

    def __init__(self, target: JdbcTarget, table_names: dict[str, str] | None = None):
        self.target = target
        self.table_names = table_names or {}

    def write(self, table: str, df: DataFrame, batch_id: int) -> None:
        self.target.append(df, self.table_names.get(table, table))

    def read(self, spark: SparkSession, table: str, before_batch: int | None = None) -> DataFrame:
        return self.target.read(spark, self.table_names.get(table, table), split_by=DIMENSION_KEYS.get(table, "view_id"))

    def create(self, tables: dict[str, DataFrame]) -> None:
        """Create the tables that the database lacks, with the columns of ``tables``; stored rows stay."""
        for table, df in tables.items():
            self.target.append(df.sparkSession.createDataFrame([], df.schema), self.table_names.get(table, table))


def write_topic(records: DataFrame, topic: str, settings: KafkaSettings | None = None,
                folder: str | None = None) -> None:
    """Write (key, value) records to a Kafka topic, or to a record folder standing in for it.

    Kafka writes use the durable producer settings; any sink error raises.
    """
    if settings is not None:
        records.select("key", "value").write.format("kafka").options(**sink_options(settings, topic)).save()
        return
    if folder is None:
        raise ValueError("give Kafka settings or a folder")
    records.select("key", "value", F.lit(topic).alias("topic")).write.mode("append").parquet(folder)
