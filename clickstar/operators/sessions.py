"""Browsing sessions: a device's views split by more than 30 minutes of inactivity.

A window per device would put a monitoring bot's views into one task, so the
ordered work runs per (device, time bucket) instead and a second, tiny pass over
one summary row per (device, bucket) stitches sessions across bucket borders.
The result is exactly that of one ordered pass per device.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickstar.functions.agents import is_bot
from clickstar.functions.keys import surrogate_key

SESSION_GAP_SECONDS = 30 * 60
# Width of the ordered-work buckets; sessions longer than this are stitched.
BUCKET_SECONDS = 3600

_SESSION = ["device_id", "session_start"]


def _micros(c: str) -> Column:
    return F.unix_micros(F.col(c))


def sessionize(views: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS,
               bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Every timed view of a device with its ``session_start`` and ``session_index``.

    Keeps all input columns.  A session starts at a device's first view and at
    every view more than ``gap_seconds`` after the previous one.
    """
    gap = gap_seconds * 1000000
    rows = (views.filter(F.col("event_time").isNotNull() & F.col("device_id").isNotNull())
            .withColumn("_bucket", F.floor(_micros("event_time") / F.lit(bucket_seconds * 1000000))))
    in_bucket = Window.partitionBy("device_id", "_bucket").orderBy("event_time")
    running = in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev = F.lag("event_time").over(in_bucket)
    brk = prev.isNull() | ((_micros("event_time") - F.unix_micros(prev)) > F.lit(gap))
    local = (rows.withColumn("_brk", brk)
             .withColumn("_local_idx", F.sum(F.col("_brk").cast("int")).over(running))
             .withColumn("_local_start", F.max(F.when(F.col("_brk"), F.col("event_time"))).over(running)))

    buckets = (local.groupBy("device_id", "_bucket")
               .agg(F.min("event_time").alias("_first"), F.max("event_time").alias("_last"),
                    F.max("_local_idx").alias("_n_local"), F.max("_local_start").alias("_last_local_start")))
    by_device = Window.partitionBy("device_id").orderBy("_bucket")
    before = by_device.rowsBetween(Window.unboundedPreceding, -1)
    upto = by_device.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev_last = F.lag("_last").over(by_device)
    cont = F.coalesce((_micros("_first") - F.unix_micros(prev_last)) <= F.lit(gap), F.lit(False))
    stitched = (buckets.withColumn("_cont", cont)
                .withColumn("_started", F.col("_n_local") - F.col("_cont").cast("int"))
                .withColumn("_offset", F.coalesce(F.sum("_started").over(before), F.lit(0)))
                .withColumn("_anchor", F.when((F.col("_n_local") > 1) | ~F.col("_cont"), F.col("_last_local_start")))
                .withColumn("_carried", F.last("_anchor", ignorenulls=True).over(upto))
                .withColumn("_carried_in", F.lag("_carried").over(by_device))
                .select("device_id", "_bucket", "_cont", "_offset", "_carried_in"))

    joined = local.join(stitched, ["device_id", "_bucket"])
    first_of_prev = (F.col("_local_idx") == 1) & F.col("_cont")
    return (joined
            .withColumn("session_start", F.when(first_of_prev, F.col("_carried_in")).otherwise(F.col("_local_start")))
            .withColumn("session_index",
                        (F.col("_offset") + F.col("_local_idx") - F.col("_cont").cast("int")).cast("int"))
            .drop("_bucket", "_brk", "_local_idx", "_local_start", "_cont", "_offset", "_carried_in"))


def sessionize_views(views: DataFrame) -> DataFrame:
    return sessionize(views).select("device_id", "original_id", "event_time", "session_start", "session_index")


def session_summary(views: DataFrame) -> DataFrame:
    """One row per session: end, views, distinct products and whole-second duration."""
    product = F.when(F.col("product_id").isNotNull(), surrogate_key(F.col("product_id")))
    out = (sessionize(views).groupBy(*_SESSION)
           .agg(F.max("event_time").alias("session_end"), F.count(F.lit(1)).alias("views"),
                F.countDistinct(product).alias("products")))
    duration = F.floor((_micros("session_end") - _micros("session_start")) / F.lit(1000000)).cast("bigint")
    return out.select(*_SESSION, "session_end", "views", "products", duration.alias("duration_seconds"))


def bounce_rate(views: DataFrame) -> DataFrame:
    """Sessions, single-view sessions and their share per UTC day of session start."""
    return (session_summary(views)
            .groupBy(F.to_date("session_start").alias("session_date"))
            .agg(F.count(F.lit(1)).alias("sessions"), F.count(F.when(F.col("views") == 1, 1)).alias("bounces"))
            .withColumn("bounce_rate", F.col("bounces") / F.col("sessions")))


def human_session_rows(views: DataFrame) -> DataFrame:
    """Session rows of sessions without any bot user agent, with a product key.

    The sessionised rows are read twice (to find bot sessions and to drop
    them), so their narrow projection is checkpointed once instead of parsing
    and sessionising the input twice.
    """
    rows = sessionize(views).select(*_SESSION, "event_time", "original_id", "current_url", "product_id",
                                    "user_agent").checkpoint()
    bots = (rows.filter(F.coalesce(is_bot(F.col("user_agent")), F.lit(False)))
            .select(*_SESSION).distinct())
    return (rows.join(bots, _SESSION, "left_anti")
            .filter(F.col("product_id").isNotNull())
            .withColumn("product", surrogate_key(F.col("product_id"))))


# Products per block when a session's product set is split for pairing.
PAIR_BLOCK = 512


def product_covisits(views: DataFrame, min_sessions: int = 2, block: int = PAIR_BLOCK) -> DataFrame:
    """Unordered product pairs seen together in at least ``min_sessions`` human sessions.

    A session's distinct products are hashed into ceil(n / block) blocks and
    pairs are formed per block pair, so a session with many products is spread
    over many tasks of bounded size instead of pairing everything in one.
    """
    sp = human_session_rows(views).select(*_SESSION, "product").distinct()
    sizes = sp.groupBy(*_SESSION).agg(F.count(F.lit(1)).alias("_n"))
    nblocks = F.ceil(F.col("_n") / F.lit(block)).cast("int")
    sp = (sp.join(sizes, _SESSION)
          .withColumn("_nb", nblocks)
          .withColumn("_blk", F.pmod(F.hash("product"), F.col("_nb"))))
    left = sp.select(*_SESSION, F.col("product").alias("_a"), F.col("_blk").alias("_bi"),
                     F.explode(F.sequence(F.col("_blk"), F.col("_nb") - 1)).alias("_bj"))
    right = sp.select(*_SESSION, F.col("product").alias("_b"), F.col("_blk").alias("_bj"),
                      F.explode(F.sequence(F.lit(0), F.col("_blk"))).alias("_bi"))
    pairs = (left.join(right, [*_SESSION, "_bi", "_bj"])
             .filter(((F.col("_bi") < F.col("_bj")) & (F.col("_a") != F.col("_b")))
                     | ((F.col("_bi") == F.col("_bj")) & (F.col("_a") < F.col("_b")))))
    return (pairs.groupBy(F.least("_a", "_b").alias("product_a"), F.greatest("_a", "_b").alias("product_b"))
            .agg(F.count(F.lit(1)).alias("sessions"))
            .filter(F.col("sessions") >= min_sessions))


def next_product_transitions(views: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Counts of (product, next different product) within human sessions.

    Rows are ordered by event_time, original_id, current_url.  Consecutive rows
    are paired within (device, time bucket); the pair across a bucket border
    comes from the last row of one bucket and the first of the next.
    """
    order_key = F.struct("event_time", "original_id", "current_url")
    rows = (human_session_rows(views)
            .withColumn("_bucket", F.floor(_micros("event_time") / F.lit(bucket_seconds * 1000000))))
    w = Window.partitionBy("device_id", "_bucket").orderBy("event_time", "original_id", "current_url")
    inner = (rows.withColumn("_prev", F.lag("product").over(w))
             .withColumn("_prev_start", F.lag("session_start").over(w))
             .filter(F.col("_prev").isNotNull() & (F.col("_prev_start") == F.col("session_start")))
             .select(F.col("_prev").alias("from_product"), F.col("product").alias("to_product")))
    ends = (rows.groupBy("device_id", "_bucket")
            .agg(F.min(F.struct(order_key.alias("k"), "product", "session_start")).alias("_head"),
                 F.max(F.struct(order_key.alias("k"), "product", "session_start")).alias("_tail")))
    by_device = Window.partitionBy("device_id").orderBy("_bucket")
    border = (ends.withColumn("_prev_tail", F.lag("_tail").over(by_device))
              .filter(F.col("_prev_tail").isNotNull()
                      & (F.col("_prev_tail.session_start") == F.col("_head.session_start")))
              .select(F.col("_prev_tail.product").alias("from_product"),
                      F.col("_head.product").alias("to_product")))
    return (inner.unionByName(border)
            .filter(F.col("from_product") != F.col("to_product"))
            .groupBy("from_product", "to_product").agg(F.count(F.lit(1)).alias("transitions")))
