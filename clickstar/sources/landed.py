"""Raw events landed as typed files, read with the fixed event schema (no inference)."""

from pyspark.sql import DataFrame, SparkSession

from clickstar.schema import RAW_EVENT_SCHEMA, RAW_FIELDS


def read_landed_events(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read landed raw events; columns the files lack come back NULL."""
    return spark.read.format(fmt).schema(RAW_EVENT_SCHEMA).load(path).select(*RAW_FIELDS)
