"""Values carried forward in time within a key, and validity periods made from them.

Ordering all rows of a device in one task would make a monitoring bot's task very long.
So rows are ordered per (key, hour), and what an hour leaves behind comes to the next
ones from a table with one row per (key, hour).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickstar import session
from clickstar.functions.keys import surrogate_key
from clickstar.operators.traffic import signed_in

# Width of the ordered-work buckets, in seconds.
BUCKET_SECONDS = 3600


def carry_forward(rows: DataFrame, key: str, values: dict[str, Column], time: str = "event_time",
                  backward: bool = False, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """``rows`` with each of ``values`` as last seen, not NULL, at or before the row's time within ``key``.

    Of several values at one time the smallest counts.  With ``backward`` it is the
    value next seen at or after the row's time.  ``rows`` is read twice, so it should be
    a stored table; rows without key or time are not expected.
    """
    at = F.unix_micros(time) * (-1 if backward else 1)
    rows = rows.withColumn("_at", at).withColumn("_bucket", F.floor(F.col("_at") / F.lit(bucket_seconds * 1000000)))
    rows = rows.withColumns({f"_{name}": value for name, value in values.items()})
    left = rows.groupBy(key, "_bucket").agg(*[
        F.min(F.when(F.col(f"_{n}").isNotNull(), F.struct((-F.col("_at")).alias("t"), F.col(f"_{n}").alias("v")))).alias(n)
        for n in values])
    before = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = left.select(key, "_bucket", *[F.last(F.col(n)["v"], ignorenulls=True).over(before).alias(f"_carried_{n}") for n in values])
    in_bucket = Window.partitionBy(key, "_bucket").orderBy("_at")
    same_time = in_bucket.rangeBetween(Window.currentRow, Window.currentRow)
    so_far = in_bucket.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumns({f"_{n}": F.min(f"_{n}").over(same_time) for n in values})
    rows = rows.withColumns({f"_{n}": F.last(f"_{n}", ignorenulls=True).over(so_far) for n in values})
    rows = rows.join(carried, [key, "_bucket"]).withColumns({n: F.coalesce(f"_{n}", f"_carried_{n}") for n in values})
    return rows.drop("_at", *[f"_{n}" for n in values], *[f"_carried_{n}" for n in values])


def device_history(views: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Validity periods of each device's resolution and user agent.

    Both keep their latest value until another comes, each by itself.  A maximal run of
    times with the same pair is a period, which the next one closes; times before either
    is known belong to none.  Changes are found within each (device, hour); only these and
    the first row of each hour are then compared along the device.
    """
    steps = session.stored(
        views.filter(F.col("event_time").isNotNull() & signed_in(F.col("device_id")))
        .groupBy(surrogate_key(F.col("device_id")).alias("device_id"), "event_time")
        .agg(F.min("resolution").alias("seen_resolution"), F.min("user_agent").alias("seen_agent")), "device_steps")
    states = carry_forward(steps, "device_id", {"resolution": F.col("seen_resolution"), "user_agent": F.col("seen_agent")},
                           bucket_seconds=bucket_seconds)
    pair = F.struct("resolution", "user_agent")
    states = states.filter("resolution IS NOT NULL OR user_agent IS NOT NULL").withColumn("pair", pair)

    def changes(rows: DataFrame, window) -> DataFrame:
        return rows.withColumn("last", F.lag("pair").over(window)).filter(~F.col("pair").eqNullSafe(F.col("last")))

    by_time = Window.partitionBy("device_id").orderBy("event_time")
    starts = changes(changes(states, Window.partitionBy("device_id", "_bucket").orderBy("event_time")), by_time)
    next_start = F.lead("event_time").over(by_time)
    return starts.select("device_id", "resolution", "user_agent", F.col("event_time").alias("valid_from"),
                         next_start.alias("valid_to"), next_start.isNull().alias("is_current"))
