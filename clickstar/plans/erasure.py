"""Erasing users from the stored tables on request."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstar import session
from clickstar.functions.keys import surrogate_key


def erase_users(requests: DataFrame, facts: DataFrame, users: DataFrame, devices: DataFrame, landed: DataFrame,
                folder: str) -> DataFrame:
    """Store the four tables below ``folder`` without the users of ``requests`` (user_id); return a receipt for each.

    A device goes with its users if no fact of anyone else is left for it.  All other
    rows stay as they are.  The given tables are not touched, so a run that fails can be
    repeated into a new folder before these take the old ones' place.

    Returns user_id, fact_rows, user_rows, device_rows, landed_rows.
    """
    asked = session.stored(requests.filter("user_id IS NOT NULL").select(F.col("user_id").alias("_user")).distinct(), "erasure_requests")
    marked = asked.withColumn("asked", F.lit(True))
    pairs = facts.groupBy("user_id", "device_id").agg(F.count(F.lit(1)).alias("n"))
    pairs = session.stored(pairs.join(marked, pairs["user_id"] == marked["_user"], "left")
                           .select("user_id", "device_id", "n", F.coalesce("asked", F.lit(False)).alias("asked")), "erasure_pairs")
    gone = pairs.groupBy(F.col("device_id").alias("_device")).agg(F.min("asked").alias("all_asked")).filter("all_asked").select("_device")

    landed_user = surrogate_key(F.col("user_id_db"))
    facts.join(asked, facts["user_id"] == asked["_user"], "left_anti").write.parquet(f"{folder}/views")
    users.join(asked, users["user_id"] == asked["_user"], "left_anti").write.parquet(f"{folder}/users")
    devices.join(gone, devices["device_id"] == gone["_device"], "left_anti").write.parquet(f"{folder}/devices")
    landed.join(asked, landed_user == asked["_user"], "left_anti").write.parquet(f"{folder}/landed_events")

    erased = devices.groupBy("device_id").agg(F.count(F.lit(1)).alias("rows")).join(gone, F.col("device_id") == F.col("_device"), "left_semi")
    counts = {
        "fact_rows": pairs.filter("asked").groupBy("user_id").agg(F.sum("n").alias("rows")),
        "user_rows": users.groupBy("user_id").agg(F.count(F.lit(1)).alias("rows")),
        "device_rows": pairs.filter("asked").join(erased, "device_id").groupBy("user_id").agg(F.sum("rows").alias("rows")),
        "landed_rows": landed.groupBy(landed_user.alias("user_id")).agg(F.count(F.lit(1)).alias("rows")),
    }
    receipts = asked.withColumnRenamed("_user", "user_id")
    for name, rows in counts.items():
        receipts = receipts.join(rows.withColumnRenamed("rows", name), "user_id", "left")
    return session.stored(receipts.select("user_id", *[F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in counts]), "receipts")
