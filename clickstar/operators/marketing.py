"""Marketing questions asked of a device's views in time order: campaigns, carts, guests who sign in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickstar import session
from clickstar.functions.keys import surrogate_key
from clickstar.operators.history import BUCKET_SECONDS, carry_forward
from clickstar.operators.quality import plausible_views
from clickstar.operators.traffic import signed_in, strip_ws

CHECKOUT, CART_ADD = "checkout_view", "cart_add"


def _tidy(text: str) -> Column:
    return F.lower(strip_ws(F.col(text)))


def campaign_attribution(views: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Checkouts and their devices per day and campaign (utm_source, utm_medium).

    A checkout is credited to the latest campaign that brought its device, up to the
    checkout itself; to none (both NULL) if there was no campaign.  Only rows that carry
    a campaign or are checkouts are put in order.
    """
    source, checkout = _tidy("utm_source"), F.col("collection") == CHECKOUT
    campaign = F.when(source != "", F.struct(source.alias("utm_source"), _tidy("utm_medium").alias("utm_medium")))
    rows = session.stored(plausible_views(views).select("device_id", "event_time", checkout.alias("checkout"), campaign.alias("brought_by"))
                          .filter("checkout OR brought_by IS NOT NULL"), "campaign_rows")
    credited = carry_forward(rows, "device_id", {"campaign": F.col("brought_by")}, bucket_seconds=bucket_seconds).filter("checkout")
    return (credited.groupBy(F.to_date("event_time").alias("event_date"), "campaign.utm_source", "campaign.utm_medium")
            .agg(F.count(F.lit(1)).alias("checkouts"), F.countDistinct("device_id").alias("devices")))


def abandoned_carts(views: DataFrame) -> DataFrame:
    """Products put in a device's cart after its last checkout, with an address for a reminder.

    What a device needs to know is its last checkout and its latest email address: one
    row per device, aggregated before the shuffle, however active the device is.
    """
    email, t = _tidy("email_address"), F.unix_micros("event_time")
    rows = session.stored(plausible_views(views).select("device_id", "product_id", "event_time", "collection", email.alias("email"))
                          .filter(F.col("collection").isin(CHECKOUT, CART_ADD) | (F.col("email") != "")), "cart_rows")
    devices = rows.groupBy("device_id").agg(
        F.max(F.when(F.col("collection") == CHECKOUT, F.col("event_time"))).alias("checked_out"),
        F.min(F.when(F.col("email") != "", F.struct((-t).alias("t"), "email"))).alias("latest"))
    adds = (rows.filter((F.col("collection") == CART_ADD) & F.col("product_id").isNotNull())
            .groupBy("device_id", surrogate_key(F.col("product_id")).alias("product_id"), "event_time").agg(F.count(F.lit(1)).alias("adds")))
    still_open = F.col("checked_out").isNull() | (F.col("event_time") > F.col("checked_out"))
    return (adds.join(devices, "device_id").filter(still_open)
            .groupBy("device_id", "product_id")
            .agg(F.sum("adds").alias("cart_adds"), F.max("event_time").alias("last_added"), F.first("latest.email").alias("email_address")))


def guest_view_stitching(views: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Every view with the user it belongs to, also if made while signed out.

    ``source`` tells where the user is from: the view itself (``own``), the device's latest
    sign-in before it (``earlier``), else its first one after it (``later``), else none (``guest``).
    """
    own = F.when(signed_in(F.col("user_id_db")), surrogate_key(F.col("user_id_db")))
    rows = session.stored(plausible_views(views).select("device_id", "original_id", "event_time", own.alias("own")), "guest_rows")
    known = session.stored(carry_forward(rows, "device_id", {"earlier": F.col("own")}, bucket_seconds=bucket_seconds)
                           .drop("_bucket"), "guest_rows")
    both = carry_forward(known, "device_id", {"later": F.col("own")}, backward=True, bucket_seconds=bucket_seconds)
    sources = ["own", "earlier", "later"]
    source = F.coalesce(*[F.when(F.col(s).isNotNull(), F.lit(s)) for s in sources], F.lit("guest"))
    return both.select("device_id", "original_id", "event_time", F.coalesce(*sources).alias("user_id"), source.alias("source"))
