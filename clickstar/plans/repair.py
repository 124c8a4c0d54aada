"""Restoring dimension rows that failed loads have lost."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstar import session
from clickstar.operators import events, star, warehouse
from clickstar.schema import DIMENSION_COLUMNS

ATTRIBUTES = ["email_address", "raw_device_id", "resolution", "user_agent"]


def lost_dimension_rows(facts: DataFrame, users: DataFrame, devices: DataFrame, records: DataFrame) -> DataFrame:
    """One row for each user or device key of ``facts`` that its dimension lacks.

    The attributes come from the topic's accepted ``records``, as a load would choose
    them; a key that is not found there keeps NULL attributes and ``recovered`` false.
    """
    orphans = session.stored(warehouse.fact_orphans(facts, users, devices).select("dimension", "key_value"), "orphans")
    accepted, _ = events.split_messages(records)
    keyed = star.with_star_keys(events.curated_events(accepted))
    needed = ["_user_key", "_device_key", "event_time", "email_address", "device_id", "resolution", "user_agent"]
    keyed = session.stored(keyed.select(*needed), "repair_events")
    parts = []
    for dimension, key, build in (("user", "user_id", star.dim_user), ("device", "device_id", star.dim_device)):
        lost = orphans.filter(F.col("dimension") == dimension).select("dimension", "key_value")
        rows = build(keyed.join(lost, keyed[f"_{dimension}_key"] == lost["key_value"], "left_semi"))
        found = rows.select(F.col(key).alias("_key"), F.lit(True).alias("_found"),
                            *[(F.col(a) if a in rows.columns else F.lit(None).cast("string")).alias(a) for a in ATTRIBUTES])
        parts.append(lost.join(found, lost["key_value"] == found["_key"], "left")
                     .select("dimension", "key_value", F.coalesce("_found", F.lit(False)).alias("recovered"), *ATTRIBUTES))
    return parts[0].unionByName(parts[1])


def repair_dimensions(sink, records: DataFrame, batch_id: int) -> DataFrame:
    """Append the lost user and device rows to the tables of ``sink`` as a new batch; return them.

    Stored rows stay as they are.  Afterwards every fact finds its rows, so another
    repair appends nothing.
    """
    spark = records.sparkSession
    tables = [sink.read(spark, t, before_batch=batch_id) for t in ("fact_view", "dim_user", "dim_device")]
    lost = session.stored(lost_dimension_rows(*tables, records), "lost_rows")
    for dimension, table in (("user", "dim_user"), ("device", "dim_device")):
        key, *others = DIMENSION_COLUMNS[table]
        rows = lost.filter(F.col("dimension") == dimension)
        sink.write(table, rows.select(F.col("key_value").alias(key), *[
            (F.col(c) if c in ATTRIBUTES else F.lit(None).cast("string")).alias(c) for c in others]), batch_id)
    return lost
