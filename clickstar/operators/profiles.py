"""One profile per signed-in user, from stored facts and new events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickstar import session
from clickstar.operators import star
from clickstar.operators.traffic import strip_ws
from clickstar.operators.warehouse import dim_user_history, fact_replay_dedup, user_dim_compaction

MISSING_KEYS = (42, 142593372)  # keys of missing and of empty ids
FIRST_DATE = 20000101  # earlier dates come from wrong clocks and units


def _known(key: str) -> Column:
    return F.when(~F.col(key).isin(*MISSING_KEYS), F.col(key))


def customer_profiles(facts: DataFrame, users: DataFrame, views: DataFrame) -> DataFrame:
    """First and last view, views, devices, favourite product and store, and email address of each user.

    ``views`` are clean views that are not in the stored ``facts`` yet.  The favourites have
    most of the user's views, ties going to the smallest key.  The address is the latest in
    ``views``, else the most frequent of the stored ones.  Views are summed per user, device,
    product and store first, so a very active user is few rows later on.
    """
    views = session.stored(views, "profile_views")
    both = fact_replay_dedup(facts).unionByName(star.fact_view(star.with_star_keys(views)))
    sums = session.stored(
        both.filter((F.col("date_id") >= FIRST_DATE) & _known("user_id").isNotNull())
        .groupBy("user_id", *[_known(f"{k}_id").alias(k) for k in ("device", "product", "store")])
        .agg(F.count(F.lit(1)).alias("n"), F.min("time_stamp").alias("first"), F.max("time_stamp").alias("last")), "profile_sums")
    out = sums.groupBy("user_id").agg(F.timestamp_millis(F.min("first")).alias("first_seen"), F.timestamp_millis(F.max("last")).alias("last_seen"),
                                      F.sum("n").alias("views"), F.countDistinct("device").alias("devices"))
    for item in ("product", "store"):
        counts = sums.filter(F.col(item).isNotNull()).groupBy("user_id", item).agg(F.sum("n").alias("n"))
        top = counts.groupBy("user_id").agg(F.min(F.struct((-F.col("n")).alias("n"), item))[item].alias(f"top_{item}"))
        out = out.join(top, "user_id", "left")
    current = dim_user_history(views).filter("is_current").select("user_id", F.col("email_address").alias("latest"))
    known = user_dim_compaction(users).select("user_id", F.lower(strip_ws(F.col("email_address"))).alias("stored"))
    return (out.join(current, "user_id", "left").join(known, "user_id", "left")
            .select("user_id", "first_seen", "last_seen", "views", "devices", "top_product", "top_store",
                    F.coalesce("latest", "stored").alias("email_address")))
