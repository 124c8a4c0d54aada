"""Traffic analytics over clean views: daily, hourly, per store, product, browser and source.

All inputs are rows of ``clean_views``.  Aggregations are hash aggregates with
map-side combining, so hot keys (a product in a tenth of all views, a bot
device) are reduced before the shuffle.  Top-k with ties uses a scalar threshold
rather than a global window, so no single task has to sort every group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickstar.functions.agents import browser_family, device_type, is_bot, operating_system
from clickstar.functions.keys import surrogate_key
from clickstar.functions.urls import referrer_host

_BLANK = r"^\s*$"


def strip_ws(text: Column) -> Column:
    """Text without leading and trailing white space."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def signed_in(user_id_db: Column) -> Column:
    """True for a user id that is neither NULL nor blank."""
    return user_id_db.isNotNull() & ~user_id_db.rlike(_BLANK)


def timed(views: DataFrame) -> DataFrame:
    """Views with an event time, plus their UTC event_date."""
    return views.filter(F.col("event_time").isNotNull()).withColumn("event_date", F.to_date("event_time"))


def _devices() -> Column:
    return F.countDistinct("device_id").alias("devices")


def daily_product_views(views: DataFrame) -> DataFrame:
    return (timed(views).filter(F.col("product_id").isNotNull())
            .groupBy("event_date", surrogate_key(F.col("product_id")).alias("product_id"))
            .agg(F.count(F.lit(1)).alias("views"), _devices()))


def daily_store_views(views: DataFrame) -> DataFrame:
    user = F.when(signed_in(F.col("user_id_db")), surrogate_key(F.col("user_id_db")))
    return (timed(views).filter(F.col("store_id").isNotNull())
            .groupBy("event_date", surrogate_key(F.col("store_id")).alias("store_id"))
            .agg(F.count(F.lit(1)).alias("views"), _devices(), F.countDistinct(user).alias("users")))


def hourly_traffic(views: DataFrame) -> DataFrame:
    bot = is_bot(F.col("user_agent"))
    return (timed(views).groupBy(F.date_trunc("hour", "event_time").alias("hour"))
            .agg(F.count(F.lit(1)).alias("views"), F.count(F.when(bot, 1)).alias("bot_views")))


def browser_daily_views(views: DataFrame) -> DataFrame:
    return (timed(views)
            .groupBy("event_date", browser_family(F.col("user_agent")).alias("browser_family"))
            .agg(F.count(F.lit(1)).alias("views"), _devices()))


def top_products_per_day(views: DataFrame, k: int = 10) -> DataFrame:
    """The k most viewed products per day; every product tied at the boundary stays."""
    daily = daily_product_views(views).select("event_date", "product_id", "views")
    w = Window.partitionBy("event_date").orderBy(F.col("views").desc())
    return daily.withColumn("rank", F.rank().over(w)).filter(F.col("rank") <= k)


def daily_active_users(views: DataFrame) -> DataFrame:
    user = F.when(signed_in(F.col("user_id_db")), surrogate_key(F.col("user_id_db")))
    return (timed(views).groupBy("event_date")
            .agg(F.countDistinct(user).alias("users"), _devices(),
                 F.countDistinct("ip").alias("ips"), F.count(F.lit(1)).alias("views")))


def views_cube(views: DataFrame) -> DataFrame:
    """Views over all eight groupings of (event_date, store_id, collection)."""
    rows = timed(views).select("event_date", surrogate_key(F.col("store_id"), null_preserving=True).alias("store_id"),
                               "collection")
    return (rows.cube("event_date", "store_id", "collection")
            .agg(F.grouping_id().cast("int").alias("grouping_id"), F.count(F.lit(1)).alias("views")))


def referrer_breakdown(views: DataFrame) -> DataFrame:
    return (views.groupBy(referrer_host(F.col("referrer_url")).alias("host"))
            .agg(F.count(F.lit(1)).alias("views"), _devices()))


def utm_campaign_views(views: DataFrame) -> DataFrame:
    return (views.groupBy(F.lower(strip_ws(F.col("utm_source"))).alias("utm_source"),
                          F.lower(strip_ws(F.col("utm_medium"))).alias("utm_medium"))
            .agg(F.count(F.lit(1)).alias("views"), _devices()))


def recommendation_engagement(views: DataFrame) -> DataFrame:
    shown = F.lower(strip_ws(F.col("show_recommendation"))) == "true"
    clicked = F.col("collection") == "recommendation_click"
    out = (views.filter(F.col("product_id").isNotNull())
           .groupBy(surrogate_key(F.col("product_id")).alias("product_id"))
           .agg(F.count(F.when(shown, 1)).alias("shown"), F.count(F.when(clicked, 1)).alias("clicks")))
    return out.withColumn("click_rate", F.when(F.col("shown") > 0, F.col("clicks") / F.col("shown")))


def option_value_views(events: DataFrame) -> DataFrame:
    """Selections per (option_label, value_label) and the rows selecting them.

    Every input row counts, exact repeats included, so each row gets an id
    before its options are exploded; the distinct count is planned as a two-step
    aggregate, which keeps a popular label pair from landing in one task.
    """
    rows = events.select(F.monotonically_increasing_id().alias("_row"), "option")
    opts = rows.select("_row", F.explode("option").alias("o")).filter(F.col("o").isNotNull())
    return (opts.groupBy(F.col("o.option_label").alias("option_label"), F.col("o.value_label").alias("value_label"))
            .agg(F.count(F.lit(1)).alias("selections"), F.countDistinct("_row").alias("events")))


FUNNEL_STAGES = [
    ("detail_devices", "product_detail_view"),
    ("option_devices", "option_select"),
    ("cart_devices", "cart_add"),
    ("checkout_devices", "checkout_view"),
]


def collection_funnel(views: DataFrame) -> DataFrame:
    """Distinct devices per day reaching each shopping stage.

    One pre-aggregation to (day, device) with a flag per stage replaces five
    distinct counts, and collapses a busy device map-side.
    """
    per_device = (timed(views).filter(F.col("device_id").isNotNull())
                  .groupBy("event_date", "device_id")
                  .agg(*[F.max((F.col("collection") == kind).cast("int")).alias(name)
                         for name, kind in FUNNEL_STAGES]))
    return per_device.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("all_devices"),
        *[F.sum(F.coalesce(F.col(name), F.lit(0))).cast("bigint").alias(name) for name, _ in FUNNEL_STAGES])


def store_conversion(views: DataFrame) -> DataFrame:
    """Per store and day: devices viewing a product detail, devices reaching checkout, and their ratio.

    One pre-aggregation to (day, store, device) with a flag per stage keeps a
    busy device from fanning out; ``conversion`` is NULL for a day without
    detail views.
    """
    per_device = (timed(views).filter(F.col("device_id").isNotNull() & F.col("store_id").isNotNull())
                  .groupBy("event_date", surrogate_key(F.col("store_id")).alias("store_id"), "device_id")
                  .agg(F.max((F.col("collection") == "product_detail_view").cast("int")).alias("_detail"),
                       F.max((F.col("collection") == "checkout_view").cast("int")).alias("_checkout")))
    out = per_device.groupBy("event_date", "store_id").agg(
        F.sum(F.coalesce("_detail", F.lit(0))).cast("bigint").alias("detail_devices"),
        F.sum(F.coalesce("_checkout", F.lit(0))).cast("bigint").alias("checkout_devices"))
    return out.withColumn("conversion", F.when(F.col("detail_devices") > 0,
                                               F.col("checkout_devices") / F.col("detail_devices")))


def device_type_daily_views(views: DataFrame) -> DataFrame:
    """Views and devices per UTC day and device type (bot, tablet, mobile, desktop)."""
    return (timed(views)
            .groupBy("event_date", device_type(F.col("user_agent"), F.col("resolution")).alias("device_type"))
            .agg(F.count(F.lit(1)).alias("views"), _devices()))


def browser_os_daily_views(views: DataFrame) -> DataFrame:
    """Views and devices per UTC day, browser family and operating system."""
    return (timed(views)
            .groupBy("event_date", browser_family(F.col("user_agent")).alias("browser_family"),
                     operating_system(F.col("user_agent")).alias("os"))
            .agg(F.count(F.lit(1)).alias("views"), _devices()))


def store_moving_average(views: DataFrame, days: int = 7) -> DataFrame:
    """Daily store views with the trailing ``days``-day average (missing days count 0)."""
    daily = daily_store_views(views).select("store_id", "event_date", "views")
    day_number = F.datediff(F.col("event_date"), F.lit("1970-01-01").cast("date"))
    w = Window.partitionBy("store_id").orderBy(day_number).rangeBetween(-(days - 1), 0)
    return daily.withColumn("avg_7d", F.sum("views").over(w) / F.lit(float(days)))


def user_retention_cohorts(views: DataFrame) -> DataFrame:
    """Active signed-in users per (first-view week, weeks since), with cohort sizes."""
    weeks = (timed(views).filter(signed_in(F.col("user_id_db")))
             .select(surrogate_key(F.col("user_id_db")).alias("user"),
                     F.to_date(F.date_trunc("week", "event_time")).alias("week"))
             .distinct())
    cohorts = weeks.groupBy("user").agg(F.min("week").alias("cohort_week"))
    active = weeks.join(cohorts, "user").select(
        "cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset"), "user")
    sizes = cohorts.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    return (active.groupBy("cohort_week", "week_offset").agg(F.count(F.lit(1)).alias("active_users"))
            .join(sizes, "cohort_week")
            .select("cohort_week", "week_offset", "active_users", "cohort_size"))


def bot_traffic(views: DataFrame) -> DataFrame:
    bot = is_bot(F.col("user_agent"))
    out = (timed(views).groupBy("event_date")
           .agg(F.count(F.lit(1)).alias("views"), F.count(F.when(bot, 1)).alias("bot_views"),
                F.countDistinct(F.when(bot, F.col("device_id"))).alias("bot_devices")))
    return out.select("event_date", "views", "bot_views",
                      (F.col("bot_views") / F.col("views")).alias("bot_share"), "bot_devices")


def top_with_ties(counts: DataFrame, measure: str, k: int) -> DataFrame:
    """Rows whose rank by ``measure`` (1 + rows strictly above) is at most k.

    The k-th largest value comes from a distributed top-k (``limit`` after
    ``orderBy`` merges per-partition tops); everything at or above it is kept,
    so boundary ties stay, and only that short list is ranked.  The counts are
    read twice, so they are checkpointed once first.
    """
    counts = counts.checkpoint()
    kth = counts.orderBy(F.col(measure).desc()).limit(k).agg(F.min(measure))
    kept = counts.filter(F.col(measure) >= kth.scalar())
    return kept.withColumn("rank", F.rank().over(Window.orderBy(F.col(measure).desc())))


def top_ips(views: DataFrame, k: int = 20) -> DataFrame:
    counts = (views.filter(F.col("ip").isNotNull()).groupBy("ip")
              .agg(F.count(F.lit(1)).alias("views"), _devices()))
    return top_with_ties(counts, "views", k).select("ip", "views", "devices", "rank")
