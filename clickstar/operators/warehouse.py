"""Maintenance and reporting on the stored warehouse tables.

Stored dimensions are appended once per load, so keys repeat; these operators
compact them to one row per key, remove replayed facts, find orphan keys and
join facts to dimensions without multiplying rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickstar.functions.keys import surrogate_key
from clickstar.operators.traffic import signed_in

_PLACEHOLDER_USERS = (42, 142593372)  # keys of missing and of empty user ids


def user_dim_compaction(users: DataFrame) -> DataFrame:
    """One row per user_id with its most frequent non-NULL email (ties: smallest)."""
    per_email = users.groupBy("user_id", "email_address").agg(F.count(F.lit(1)).alias("n"))
    best = F.min(F.struct(F.col("email_address").isNull().alias("_null"), (-F.col("n")).alias("_neg"),
                          F.col("email_address").alias("_email")))
    return (per_email.groupBy("user_id")
            .agg(best.alias("_best"), F.sum("n").alias("stored_rows"))
            .select("user_id", F.col("_best._email").alias("email_address"), "stored_rows"))


_DEVICE_ATTRS = ["raw_device_id", "resolution", "user_agent", "os", "device_model", "device_type"]


def device_dim_compaction(devices: DataFrame) -> DataFrame:
    """One row per device_id from its most frequent full row (ties: smallest attributes)."""
    per_row = devices.groupBy("device_id", *_DEVICE_ATTRS).agg(F.count(F.lit(1)).alias("n"))
    best = F.min(F.struct((-F.col("n")).alias("_neg"), *[F.col(a) for a in _DEVICE_ATTRS]))
    return (per_row.groupBy("device_id")
            .agg(best.alias("_best"), F.sum("n").alias("stored_rows"))
            .select("device_id", *[F.col(f"_best.{a}").alias(a) for a in _DEVICE_ATTRS], "stored_rows"))


def fact_replay_dedup(facts: DataFrame) -> DataFrame:
    """One row per distinct fact row; view_id alone is not a key."""
    return facts.distinct()


def fact_orphans(facts: DataFrame, users: DataFrame, devices: DataFrame) -> DataFrame:
    """Fact keys with no stored user or device row, with the fact rows carrying them.

    Facts are counted per key before the anti-join, so a hot key joins as one row.
    """
    parts = []
    for dim, key, stored in (("user", "user_id", users), ("device", "device_id", devices)):
        per_key = facts.groupBy(F.col(key).alias("key_value")).agg(F.count(F.lit(1)).alias("fact_rows"))
        known = stored.select(F.col(key).alias("_known")).distinct()
        parts.append(per_key.join(known, per_key["key_value"] == known["_known"], "left_anti")
                     .select(F.lit(dim).alias("dimension"), "key_value", "fact_rows"))
    return parts[0].unionByName(parts[1])


def star_join_views(facts: DataFrame, users: DataFrame, devices: DataFrame) -> DataFrame:
    """Facts with user and device attributes from the compacted (one row per key) dimensions."""
    u = user_dim_compaction(users).select("user_id", "email_address")
    d = device_dim_compaction(devices).select("device_id", "raw_device_id", "resolution", "user_agent")
    return (facts.join(u, "user_id", "left").join(d, "device_id", "left")
            .select("view_id", "date_id", "time_stamp", "product_id", "store_id", "user_id", "email_address",
                    "device_id", "raw_device_id", "resolution", "user_agent"))


def facts_with_dimensions(tables: dict[str, DataFrame]) -> DataFrame:
    """Facts with the attributes of their date, user and device, from dimensions that hold each key once."""
    dates = tables["dim_date"].select(F.col("date_id").alias("_date"), "full_date")
    users = tables["dim_user"].select("user_id", "email_address")
    devices = tables["dim_device"].select("device_id", "raw_device_id", "resolution", "user_agent")
    facts = tables["fact_view"]
    return (facts.join(dates, facts["date_id"] == dates["_date"], "left").join(users, "user_id", "left").join(devices, "device_id", "left")
            .select("view_id", "product_id", "store_id", "date_id", "full_date", "user_id", "email_address", "device_id",
                    "raw_device_id", "resolution", "user_agent", "ip_address", "time_stamp"))


def warehouse_daily_views(facts: DataFrame) -> DataFrame:
    """Views, devices and real users per (date_id, store_id) of de-duplicated facts."""
    real_user = F.when(~F.col("user_id").isin(*_PLACEHOLDER_USERS), F.col("user_id"))
    return (fact_replay_dedup(facts).groupBy("date_id", "store_id")
            .agg(F.count(F.lit(1)).alias("views"), F.countDistinct("device_id").alias("devices"),
                 F.countDistinct(real_user).alias("users")))


# Width of the ordered-work buckets of the email history, in seconds.
HISTORY_BUCKET_SECONDS = 86400


def dim_user_history(views: DataFrame, bucket_seconds: int = HISTORY_BUCKET_SECONDS) -> DataFrame:
    """Validity periods of each signed-in user's (normalised) email address.

    Rows are ordered per user by time, then email; each maximal run of one email
    is a period, and the next period's start closes it.  Changes are found per
    (user, day) and at the borders between a user's consecutive days, so a very
    active user is spread over many tasks; only the change points, one per
    period, are then ordered per user.
    """
    rows = (views.filter(F.col("event_time").isNotNull() & F.col("email_address").isNotNull()
                         & signed_in(F.col("user_id_db")))
            .select(surrogate_key(F.col("user_id_db")).alias("user_id"),
                    F.lower(F.regexp_replace("email_address", r"^\s+|\s+$", "")).alias("email_address"),
                    "event_time")
            .withColumn("_bucket", F.floor(F.unix_micros("event_time") / F.lit(bucket_seconds * 1000000))))
    in_bucket = Window.partitionBy("user_id", "_bucket").orderBy("event_time", "email_address")
    inner = (rows.withColumn("_prev", F.lag("email_address").over(in_bucket))
             .filter(F.col("_prev").isNotNull() & (F.col("_prev") != F.col("email_address")))
             .select("user_id", "email_address", F.col("event_time").alias("valid_from")))
    order = F.struct("event_time", "email_address")
    ends = rows.groupBy("user_id", "_bucket").agg(F.min(order).alias("_head"), F.max(order).alias("_tail"))
    by_user = Window.partitionBy("user_id").orderBy("_bucket")
    border = (ends.withColumn("_prev_tail", F.lag("_tail").over(by_user))
              .filter(F.col("_prev_tail").isNull()
                      | (F.col("_prev_tail.email_address") != F.col("_head.email_address")))
              .select("user_id", F.col("_head.email_address").alias("email_address"),
                      F.col("_head.event_time").alias("valid_from")))
    starts = inner.unionByName(border)
    nxt = Window.partitionBy("user_id").orderBy("valid_from", "email_address")
    return (starts.withColumn("valid_to", F.lead("valid_from").over(nxt))
            .withColumn("is_current", F.lead(F.lit(1)).over(nxt).isNull())
            .select("user_id", "email_address", "valid_from", "valid_to", "is_current"))
