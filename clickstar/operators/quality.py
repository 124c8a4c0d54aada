"""Data-quality audits: rejected messages, type drift, unknown fields, bad times, key clashes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickstar.functions.keys import positive_hash, surrogate_key, view_id_source
from clickstar.functions.payload import is_json_object, mark_rejections
from clickstar.schema import RAW_FIELDS

_POSITION = ["topic", "partition", "offset"]
_BLANK = r"^\s*$"


def quarantine_stats(records: DataFrame) -> DataFrame:
    """Rejected distinct records per (record hour, reason) and their share of the hour."""
    marked = (mark_rejections(records.dropDuplicates(_POSITION))
              .select(F.date_trunc("hour", "timestamp").alias("hour"), "reason"))
    counts = marked.groupBy("hour", "reason").agg(F.count(F.lit(1)).alias("rejected"))
    total = F.sum("rejected").over(Window.partitionBy("hour"))
    return (counts.withColumn("share", F.col("rejected") / total)
            .filter(F.col("reason").isNotNull())
            .select("hour", "reason", "rejected", "share"))


def _accepted_objects(records: DataFrame) -> DataFrame:
    return (mark_rejections(records.dropDuplicates(_POSITION))
            .filter(F.col("reason").isNull() & is_json_object(F.col("value")))
            .select(F.col("value").cast("string").alias("payload")))


def _json_type(value) -> F.Column:
    schema = F.schema_of_variant(value)
    return (F.when(value.isNull(), F.lit(None).cast("string"))
            .when(F.is_variant_null(value), F.lit("null"))
            .when(schema == "STRING", F.lit("string"))
            .when(schema == "BOOLEAN", F.lit("boolean"))
            .when(schema.startswith("OBJECT"), F.lit("object"))
            .when(schema.startswith("ARRAY"), F.lit("array"))
            .otherwise(F.lit("number")))


def field_type_drift(records: DataFrame) -> DataFrame:
    """Records per (schema field, JSON type it arrives with); absent fields give no row.

    Each accepted object is exploded into its top-level (key, value) pairs with
    a lateral ``variant_explode``, so only the keys present are typed.
    """
    parsed = _accepted_objects(records).select(F.parse_json("payload").alias("v"))
    pairs = parsed.lateralJoin(records.sparkSession.tvf.variant_explode(F.col("v").outer()))
    return (pairs.filter(F.col("key").isin(*RAW_FIELDS))
            .groupBy(F.col("key").alias("field"), _json_type(F.col("value")).alias("json_type"))
            .agg(F.count(F.lit(1)).alias("messages")))


def unknown_fields(records: DataFrame) -> DataFrame:
    """Top-level payload keys outside the schema (exact case), with records carrying them."""
    keys = _accepted_objects(records).select(
        F.explode(F.array_distinct(F.json_object_keys("payload"))).alias("field"))
    return (keys.filter(~F.col("field").isin(*RAW_FIELDS))
            .groupBy("field").agg(F.count(F.lit(1)).alias("messages")))


def time_anomaly() -> Column:
    """Why an event's time cannot be right, else NULL: before 2000 (seconds sent as ms) or over 5 minutes ahead of arrival."""
    t, r = F.col("event_time"), F.col("record_time")
    return (F.when(t < F.lit("2000-01-01 00:00:00").cast("timestamp"), F.lit("before_2000"))
            .when(t > r + F.expr("INTERVAL 5 MINUTES"), F.lit("ahead_of_arrival")))


def time_unit_anomalies(views: DataFrame) -> DataFrame:
    """Events whose time cannot be right, with the reason."""
    return (views.filter(F.col("event_time").isNotNull())
            .select("original_id", "api_version", "event_time", "record_time", time_anomaly().alias("anomaly"))
            .filter(F.col("anomaly").isNotNull()))


def plausible_views(views: DataFrame) -> DataFrame:
    """Views of a known device at a time that can be right."""
    return views.filter(F.col("event_time").isNotNull() & F.col("device_id").isNotNull() & time_anomaly().isNull())


def late_arrivals(views: DataFrame) -> DataFrame:
    """Per event day: events, events over an hour late, and the longest delay in seconds."""
    delay = F.unix_micros("record_time") - F.unix_micros("event_time")
    return (views.filter(F.col("event_time").isNotNull())
            .groupBy(F.to_date("event_time").alias("event_date"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count(F.when(delay > F.lit(3600 * 1000000), 1)).alias("late"),
                 F.max(F.when(delay > 0, F.floor(delay / F.lit(1000000)))).cast("bigint").alias("max_delay_seconds")))


_DIMENSION_IDS = [("product", "product_id"), ("store", "store_id"), ("user", "user_id_db"), ("device", "device_id")]


def key_collisions(views: DataFrame) -> DataFrame:
    """Surrogate keys reached by two or more distinct raw id texts (NULL is one text)."""
    pairs = F.array(*[F.struct(F.lit(dim).alias("dimension"), F.col(col).alias("raw"))
                      for dim, col in _DIMENSION_IDS])
    ids = views.select(F.explode(pairs).alias("p")).select("p.dimension", "p.raw")
    per_text = (ids.groupBy("dimension", "raw").agg(F.count(F.lit(1)).alias("n"))
                .withColumn("key_value", surrogate_key(F.col("raw"))))
    return (per_text.groupBy("dimension", "key_value")
            .agg(F.count(F.lit(1)).alias("raw_texts"), F.sum("n").alias("rows"))
            .filter(F.col("raw_texts") >= 2))


def view_id_collisions(curated: DataFrame) -> DataFrame:
    """View ids hashed from two or more distinct source texts."""
    src = view_id_source(F.col("original_id"), F.col("ip"), F.col("event_time"))
    per_source = curated.groupBy(src.alias("source")).agg(F.count(F.lit(1)).alias("n"))
    return (per_source.groupBy(positive_hash(F.col("source")).alias("view_id"))
            .agg(F.count(F.lit(1)).alias("sources"), F.sum("n").alias("rows"))
            .filter(F.col("sources") >= 2))


def null_key_audit(curated: DataFrame) -> DataFrame:
    """Per dimension, facts keyed by a missing id, the real id 42, or an empty id; one scan."""
    aggs = []
    for dim, col in _DIMENSION_IDS:
        c = F.col(col)
        aggs += [F.count(F.when(c.isNull(), 1)).alias(f"{dim}_null"),
                 F.count(F.when(c.isNotNull() & (surrogate_key(c) == 42), 1)).alias(f"{dim}_42"),
                 F.count(F.when(c.rlike(_BLANK), 1)).alias(f"{dim}_empty")]
    totals = curated.groupBy().agg(F.count(F.lit(1)).alias("all_rows"), *aggs)
    stack = ", ".join(f"'{d}', {d}_null, {d}_42, {d}_empty" for d, _ in _DIMENSION_IDS)
    return totals.selectExpr(
        f"stack({len(_DIMENSION_IDS)}, {stack}) as (dimension, null_ids, real_42, empty_ids)", "all_rows")


def relay_dead_letters(records: DataFrame) -> DataFrame:
    """External-topic records the relay cannot forward: NULL or non-UTF-8 values."""
    reason = (F.when(F.col("value").isNull(), F.lit("null_value"))
              .when(~F.is_valid_utf8(F.col("value").cast("string")), F.lit("invalid_utf8")))
    return (records.select("topic", "partition", "offset", reason.alias("reason"))
            .filter(F.col("reason").isNotNull())
            .dropDuplicates(_POSITION)
            .select("partition", "offset", "reason"))


__all__ = ["field_type_drift", "key_collisions", "late_arrivals", "null_key_audit", "quarantine_stats",
           "relay_dead_letters", "time_unit_anomalies", "unknown_fields", "view_id_collisions"]
