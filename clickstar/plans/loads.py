"""Loading the star schema.

``load_star_batch`` is the per-batch loader that batch backfills and the
streaming job share: it tests for an empty batch, computes keys once and keeps
them persisted for the six writes, writes the five dimensions before the fact,
counts each table's rows in the same pass as its write, and re-raises the first
write failure.
"""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from clickstar.functions.payload import encode_payload
from clickstar.operators import events, star
from clickstar.schema import DIMENSION_KEYS, RAW_EVENT_SCHEMA, RAW_FIELDS, STAR_TABLES
from clickstar.sources.sinks import replace_batch

log = logging.getLogger("clickstar.loads")

APPEND = "append"
NEW_KEYS = "new_keys"


def write_counted(df: DataFrame, write, name: str) -> int:
    """Run ``write(df)`` and return the rows it wrote, counted in the same pass."""
    obs = Observation(f"rows_{name}")
    write(df.observe(obs, F.count(F.lit(1)).alias("rows")))
    return int(obs.get.get("rows", 0))


def load_star_batch(curated: DataFrame, batch_id: int, sink, mode: str = APPEND,
                    stored: dict | None = None) -> list[tuple[int, str, int]]:
    """Write one batch's dimensions, then its facts; return (order, table, rows) per write.

    ``mode='new_keys'`` appends only dimension rows whose key (NULL-safe) is not
    in ``stored[table]`` (a function of the batch id giving the stored rows, so
    a replayed batch can leave out its own earlier output).  An empty batch
    writes nothing and returns no rows.
    """
    log.info("loading batch %s", batch_id)
    keyed = star.with_star_keys(curated).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if keyed.isEmpty():
            log.info("batch %s is empty; nothing written", batch_id)
            return []
        written = []
        for order, table in enumerate(STAR_TABLES, start=1):
            df = star.BUILDERS[table](keyed)
            if mode == NEW_KEYS and table in DIMENSION_KEYS and stored and table in stored:
                df = star.new_dimension_rows(df, stored[table](batch_id), DIMENSION_KEYS[table])
            try:
                rows = write_counted(df, lambda d, t=table: sink.write(t, d, batch_id), table)
            except Exception:
                log.exception("batch %s: writing %s failed", batch_id, table)
                raise
            written.append((order, table, rows))
        return written
    finally:
        keyed.unpersist()


def write_log(spark: SparkSession, written: list[tuple[int, str, int]]) -> DataFrame:
    return spark.createDataFrame(written, "write_order INT, table_name STRING, rows_written BIGINT")


def star_batch_load(records: DataFrame, sink, batch_id: int = 0) -> list[tuple[int, str, int]]:
    """Backfill: the whole topic export as one batch through decode, parse, curate and the star."""
    return load_star_batch(events.curated_events(records), batch_id, sink)


def landed_star_load(raw: DataFrame, sink, batch_id: int = 0) -> list[tuple[int, str, int]]:
    """Load raw events landed as typed files through the same star builder."""
    return load_star_batch(events.curated_from_raw(raw), batch_id, sink)


def validated_star_load(records: DataFrame, sink, quarantine_path: str,
                        batch_id: int = 0) -> tuple[list[tuple[int, str, int]], int]:
    """Quarantine unusable records, then load the star from the accepted ones.

    Returns the star's write log and the number of quarantined rows; quarantined
    plus loaded rows equal the input rows.
    """
    accepted, rejected = events.split_messages(records)
    quarantined = write_counted(
        rejected.select("partition", "offset", "timestamp", "value", "reason"),
        lambda d: replace_batch(d, quarantine_path, batch_id),
        "quarantine")
    return load_star_batch(events.curated_events(accepted), batch_id, sink), quarantined


def stored_dimension(sink, initial: DataFrame, table: str):
    """Stored rows of a dimension for the new-keys load of a given batch.

    The initial table plus rows this sink appended in earlier batches; the
    batch's own earlier output is left out, so replaying it appends it again in
    full instead of losing it.
    """
    cols = initial.columns

    def rows(batch_id: int) -> DataFrame:
        if not sink.exists(table):
            return initial
        earlier = sink.read(initial.sparkSession, table, before_batch=batch_id).select(*cols)
        return initial.unionByName(earlier)
    return rows


def load_into_warehouse(curated: DataFrame, batch_id: int, sink) -> list[tuple[int, str, int]]:
    """Append a batch to the tables that ``sink`` holds: new dimension keys and all facts.

    A dimension row is appended only if no earlier batch stored its key, so
    loading the same events again as another batch appends facts alone.
    """
    def earlier(table):
        return lambda batch: sink.read(curated.sparkSession, table, before_batch=batch)
    stored = {table: earlier(table) for table in DIMENSION_KEYS if sink.exists(table)}
    return load_star_batch(curated, batch_id, sink, mode=NEW_KEYS, stored=stored)


def load_into_database(curated: DataFrame, batch_id: int, sink) -> list[tuple[int, str, int]]:
    """Append a batch to a database: dimension rows with keys it lacks, then all facts.

    Missing tables are created first.  Only key columns are read back, over several
    connections.
    """
    spark = curated.sparkSession
    sink.create(star.build_star(curated))
    stored = {table: lambda _, t=table: sink.read(spark, t) for table in DIMENSION_KEYS}
    return load_star_batch(curated, batch_id, sink, mode=NEW_KEYS, stored=stored)


def rewrite_without_duplicates(facts: DataFrame, target: str) -> int:
    """Write one row per distinct fact row as a new table at ``target``; return its rows.

    The new table is written beside the old one (the write fails if ``target``
    exists), so readers switch to it once it is complete and nothing is lost if
    the job stops half-way.
    """
    return write_counted(facts.distinct(), lambda d: d.write.mode("errorifexists").parquet(target), "dedup")


def publish_records(events_df: DataFrame, topic: str, write) -> DataFrame:
    """Keyed records of events: key is the device id's UTF-8 bytes, value the event as JSON bytes.

    ``write(records, topic)`` performs the write and raises on any sink error.
    """
    ts = F.col("time_stamp")
    event = F.struct(*[(F.when(~F.isnan(ts), ts) if n == "time_stamp" else F.col(n)).alias(n) for n in RAW_FIELDS])
    records = events_df.select(F.encode(F.col("device_id"), "UTF-8").alias("key"),
                               encode_payload(event, RAW_EVENT_SCHEMA).alias("value"))
    write(records, topic)
    return records


# Largest message value the publisher offers to the sink, in bytes.
MAX_MESSAGE_BYTES = 1000000


def publish_with_counts(records: DataFrame, topic: str, write,
                        max_bytes: int = MAX_MESSAGE_BYTES) -> tuple[int, int]:
    """Republish usable values; return (published, rejected) observed in the write's own pass.

    A value is rejected beforehand when NULL or longer than ``max_bytes``; broken
    JSON and repeats are published as they are.
    """
    ok = F.col("value").isNotNull() & (F.octet_length("value") <= F.lit(max_bytes))
    obs = Observation("publish")
    marked = records.select("key", "value", ok.alias("_ok")).observe(
        obs, F.count(F.when(F.col("_ok"), 1)).alias("published"),
        F.count(F.when(~F.col("_ok"), 1)).alias("rejected"))
    write(marked.filter(F.col("_ok")).select("key", "value"), topic)
    got = obs.get
    return int(got.get("published", 0)), int(got.get("rejected", 0))
