"""Job entry points: each takes a session and a folder of tables and returns a DataFrame.

The folder holds one Parquet table per name: ``view_messages`` (local topic
export), ``source_records`` (external topic export), ``landed_events`` (typed raw
events) and the stored warehouse tables ``warehouse_views``, ``warehouse_users``
and ``warehouse_devices``.  Batch jobs return lazy DataFrames; jobs that load or
stream write below the session's shared folder and return what they stored.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstar import programs, session
from clickstar.functions import keys, payload, time as timefn
from clickstar.functions.agents import browser_family, device_type, operating_system
from clickstar.operators import events, graph, history, learning, locations, marketing, profiles, quality, sessions, sketches, star, traffic
from clickstar.operators import warehouse as wh
from clickstar.plans import loads, repair
from clickstar.plans.reports import ReportStore
from clickstar.schema import FACT_VIEW_COLUMNS, RAW_EVENT_SCHEMA, RAW_FIELDS, RECORD_SCHEMA, STAR_TABLES
from clickstar.sources.jdbc import JdbcTarget
from clickstar.sources.landed import read_landed_events
from clickstar.sources.replay import replay
from clickstar.sources.sinks import JdbcStarSink, ParquetStarSink, write_topic
from clickstar.sources.topics import LOCAL_TOPIC, read_record_stream, read_records
from clickstar.streaming import relay, responses, star_stream, windows


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def stream_path(tables_dir: str, name: str) -> str:
    """The path of a table for a stream, which takes a single file only by a pattern, and a folder of files either way."""
    return table_path(tables_dir, f"{{{name}}}")


def view_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.configure(spark)
    return read_records(spark, table_path(tables_dir, "view_messages"))


def source_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.configure(spark)
    return read_records(spark, table_path(tables_dir, "source_records"))


def landed_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.configure(spark)
    return read_landed_events(spark, table_path(tables_dir, "landed_events"))


def warehouse(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    session.configure(spark)
    return spark.read.parquet(table_path(tables_dir, f"warehouse_{name}"))


def empty_like(df: DataFrame) -> DataFrame:
    """An empty DataFrame with the schema of ``df``."""
    return df.sparkSession.createDataFrame([], df.schema)


def curated(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.curated_events(view_messages(spark, tables_dir))


def clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.clean_views(view_messages(spark, tables_dir))


def batch_star(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return star.build_star(curated(spark, tables_dir))


# --- records to curated events -------------------------------------------------

def decode_payload_job(spark, tables_dir):
    """Value bytes as payload text, with the record position."""
    return events.decode_payload(view_messages(spark, tables_dir))


def parse_events_job(spark, tables_dir):
    """The 21 raw event fields of every record, parsed permissively."""
    return events.parse_events(view_messages(spark, tables_dir))


def validate_messages_job(spark, tables_dir):
    """Accepted or rejected (with a reason) per distinct record."""
    return events.validate_messages(view_messages(spark, tables_dir))


def normalize_events_job(spark, tables_dir):
    """Parsed events with event_time and option_json."""
    return events.normalize_events(events.parse_events(view_messages(spark, tables_dir), keep=()))


def curated_events_job(spark, tables_dir):
    """The 20 curated columns of every record."""
    return curated(spark, tables_dir)


def record_dedup_job(spark, tables_dir):
    """One row per record position of the local topic export."""
    return events.record_dedup(view_messages(spark, tables_dir))


def redelivery_report_job(spark, tables_dir):
    """Events delivered more than once, with their first copy."""
    return events.redelivery_report(view_messages(spark, tables_dir))


def clean_views_job(spark, tables_dir):
    """Validated, de-duplicated curated events: the input of the analytics."""
    return clean(spark, tables_dir)


# --- scalar functions over landed events ---------------------------------------

def epoch_to_timestamp_job(spark, tables_dir):
    df = landed_events(spark, tables_dir)
    return df.select("id", "time_stamp", timefn.epoch_to_timestamp(F.col("time_stamp")).alias("event_time"))


def options_to_json_job(spark, tables_dir):
    df = landed_events(spark, tables_dir)
    return df.select("id", payload.options_to_json(F.col("option")).alias("option_json"))


def _landed_times(spark, tables_dir):
    df = landed_events(spark, tables_dir)
    return df.select("*", timefn.epoch_to_timestamp(F.col("time_stamp")).alias("event_time"))


def calendar_parts_job(spark, tables_dir):
    df = _landed_times(spark, tables_dir)
    parts = timefn.calendar_parts(F.col("event_time"))
    return df.select("id", *[c.alias(n) for n, c in parts.items()])


def is_weekend_job(spark, tables_dir):
    df = _landed_times(spark, tables_dir)
    return df.select("id", timefn.is_weekend(F.col("event_time")).alias("is_weekend"))


def date_key_job(spark, tables_dir):
    df = _landed_times(spark, tables_dir)
    return df.select("id", timefn.date_key(F.col("event_time")).alias("date_id"))


def epoch_millis_floor_job(spark, tables_dir):
    df = _landed_times(spark, tables_dir)
    return df.select("id", timefn.epoch_millis_floor(F.col("event_time")).alias("time_stamp_ms"))


def view_id_job(spark, tables_dir):
    df = _landed_times(spark, tables_dir)
    return df.select("id", keys.view_id(F.col("_id"), F.col("ip"), F.col("event_time")).alias("view_id"))


def surrogate_key_job(spark, tables_dir):
    """Key of every distinct id text of the four dimension id columns."""
    df = landed_events(spark, tables_dir)
    ids = df.select(F.explode(F.array("product_id", "store_id", "user_id_db", "device_id")).alias("id_text"))
    return ids.distinct().select("id_text", keys.surrogate_key(F.col("id_text")).alias("key"))


def encode_payload_job(spark, tables_dir):
    """Outbound bytes of the event id, the whole event and its time."""
    df = landed_events(spark, tables_dir)
    types = {f.name: f.dataType for f in RAW_EVENT_SCHEMA.fields}
    ts = F.col("time_stamp")
    clean_ts = F.when(~F.isnan(ts), ts)
    event = F.struct(*[(clean_ts if n == "time_stamp" else F.col(n)).alias(n) for n in RAW_FIELDS])
    return df.select(
        "id",
        payload.encode_payload(F.col("_id"), types["_id"]).alias("id_bytes"),
        payload.encode_payload(event, RAW_EVENT_SCHEMA).alias("event_bytes"),
        payload.encode_payload(ts, types["time_stamp"]).alias("time_bytes"),
    )


# --- the star -----------------------------------------------------------------

def fact_view_job(spark, tables_dir):
    return batch_star(spark, tables_dir)["fact_view"]


def dim_product_job(spark, tables_dir):
    return batch_star(spark, tables_dir)["dim_product"]


def dim_store_job(spark, tables_dir):
    return batch_star(spark, tables_dir)["dim_store"]


def dim_user_job(spark, tables_dir):
    return batch_star(spark, tables_dir)["dim_user"]


def dim_device_job(spark, tables_dir):
    return batch_star(spark, tables_dir)["dim_device"]


def dim_device_profiled_job(spark, tables_dir):
    """The device dimension of the batch with os and device_type filled by the device rules."""
    return star.build_star(curated(spark, tables_dir), profile_devices=True)["dim_device"]


def dim_date_job(spark, tables_dir):
    return batch_star(spark, tables_dir)["dim_date"]


def star_schema_job(spark, tables_dir):
    """Row counts and orphan facts of the star built from the whole topic export."""
    session.shared_dir(spark)
    return star.star_report(star.build_star(curated(spark, tables_dir), materialize=True))


def non_null_keys_job(spark, tables_dir):
    return star.non_null_keys(curated(spark, tables_dir))


def dim_user_new_keys_job(spark, tables_dir):
    return star.new_dimension_rows(batch_star(spark, tables_dir)["dim_user"],
                                   warehouse(spark, tables_dir, "users"), "user_id")


def dim_device_new_keys_job(spark, tables_dir):
    return star.new_dimension_rows(batch_star(spark, tables_dir)["dim_device"],
                                   warehouse(spark, tables_dir, "devices"), "device_id")


# --- traffic analytics over clean views ---------------------------------------


def daily_product_views_job(spark, tables_dir):
    return traffic.daily_product_views(clean(spark, tables_dir))


def daily_store_views_job(spark, tables_dir):
    return traffic.daily_store_views(clean(spark, tables_dir))


def hourly_traffic_job(spark, tables_dir):
    return traffic.hourly_traffic(clean(spark, tables_dir))


def browser_daily_views_job(spark, tables_dir):
    return traffic.browser_daily_views(clean(spark, tables_dir))


def top_products_per_day_job(spark, tables_dir):
    return traffic.top_products_per_day(clean(spark, tables_dir))


def daily_active_users_job(spark, tables_dir):
    return traffic.daily_active_users(clean(spark, tables_dir))


def views_cube_job(spark, tables_dir):
    return traffic.views_cube(clean(spark, tables_dir))


def referrer_breakdown_job(spark, tables_dir):
    return traffic.referrer_breakdown(clean(spark, tables_dir))


def utm_campaign_views_job(spark, tables_dir):
    return traffic.utm_campaign_views(clean(spark, tables_dir))


def recommendation_engagement_job(spark, tables_dir):
    return traffic.recommendation_engagement(clean(spark, tables_dir))


def option_value_views_job(spark, tables_dir):
    return traffic.option_value_views(landed_events(spark, tables_dir))


def collection_funnel_job(spark, tables_dir):
    return traffic.collection_funnel(clean(spark, tables_dir))


def store_conversion_job(spark, tables_dir):
    """Detail-to-checkout device conversion per store and day."""
    return traffic.store_conversion(clean(spark, tables_dir))


def device_type_daily_views_job(spark, tables_dir):
    """Daily views and devices per device type."""
    return traffic.device_type_daily_views(clean(spark, tables_dir))


def browser_os_daily_views_job(spark, tables_dir):
    """Daily views and devices per browser family and operating system."""
    return traffic.browser_os_daily_views(clean(spark, tables_dir))


def store_moving_average_job(spark, tables_dir):
    return traffic.store_moving_average(clean(spark, tables_dir))


def user_retention_cohorts_job(spark, tables_dir):
    return traffic.user_retention_cohorts(clean(spark, tables_dir))


def bot_traffic_job(spark, tables_dir):
    return traffic.bot_traffic(clean(spark, tables_dir))


def top_ips_job(spark, tables_dir):
    session.shared_dir(spark)
    return traffic.top_ips(clean(spark, tables_dir))


# --- data quality -------------------------------------------------------------

def quarantine_stats_job(spark, tables_dir):
    return quality.quarantine_stats(view_messages(spark, tables_dir))


def field_type_drift_job(spark, tables_dir):
    return quality.field_type_drift(view_messages(spark, tables_dir))


def unknown_fields_job(spark, tables_dir):
    return quality.unknown_fields(view_messages(spark, tables_dir))


def time_unit_anomalies_job(spark, tables_dir):
    return quality.time_unit_anomalies(clean(spark, tables_dir))


def late_arrivals_job(spark, tables_dir):
    return quality.late_arrivals(clean(spark, tables_dir))


def key_collisions_job(spark, tables_dir):
    return quality.key_collisions(clean(spark, tables_dir))


def view_id_collisions_job(spark, tables_dir):
    return quality.view_id_collisions(curated(spark, tables_dir))


def null_key_audit_job(spark, tables_dir):
    return quality.null_key_audit(curated(spark, tables_dir))


def relay_dead_letters_job(spark, tables_dir):
    return quality.relay_dead_letters(source_records(spark, tables_dir))


def local_time_offset_job(spark, tables_dir):
    views = clean(spark, tables_dir).filter(F.col("event_time").isNotNull())
    return views.select("original_id", "device_id", "event_time", "local_time",
                        timefn.local_time_offset(F.col("local_time"), F.col("event_time")).alias("offset_minutes"))


def browser_family_job(spark, tables_dir):
    agents = landed_events(spark, tables_dir).select("user_agent").distinct()
    return agents.select("user_agent", browser_family(F.col("user_agent")).alias("browser_family"))


def device_profile_job(spark, tables_dir):
    devices = warehouse(spark, tables_dir, "devices").select(
        "device_id", "raw_device_id", "resolution", "user_agent").distinct()
    return devices.select("device_id", "raw_device_id", "resolution", "user_agent",
                          operating_system(F.col("user_agent")).alias("os"),
                          F.lit(None).cast("string").alias("device_model"),
                          device_type(F.col("user_agent"), F.col("resolution")).alias("device_type"))


# --- stored warehouse ---------------------------------------------------------

def user_dim_compaction_job(spark, tables_dir):
    return wh.user_dim_compaction(warehouse(spark, tables_dir, "users"))


def device_dim_compaction_job(spark, tables_dir):
    return wh.device_dim_compaction(warehouse(spark, tables_dir, "devices"))


def fact_replay_dedup_job(spark, tables_dir):
    """Rewrite the stored facts without replayed duplicates; return the new table."""
    target = session.new_work_dir(spark, "fact_view_dedup")
    loads.rewrite_without_duplicates(warehouse(spark, tables_dir, "views"), target)
    return spark.read.parquet(target)


def fact_orphans_job(spark, tables_dir):
    return wh.fact_orphans(warehouse(spark, tables_dir, "views"), warehouse(spark, tables_dir, "users"),
                           warehouse(spark, tables_dir, "devices"))


def star_join_views_job(spark, tables_dir):
    return wh.star_join_views(warehouse(spark, tables_dir, "views"), warehouse(spark, tables_dir, "users"),
                              warehouse(spark, tables_dir, "devices"))


def warehouse_daily_views_job(spark, tables_dir):
    return wh.warehouse_daily_views(warehouse(spark, tables_dir, "views"))


def dim_user_history_job(spark, tables_dir):
    return wh.dim_user_history(clean(spark, tables_dir))


def device_history_job(spark, tables_dir):
    """Validity periods of each device's resolution and user agent."""
    return history.device_history(clean(spark, tables_dir))


def campaign_attribution_job(spark, tables_dir):
    """Checkouts per day and the campaign that last brought their device."""
    return marketing.campaign_attribution(clean(spark, tables_dir))


def abandoned_carts_job(spark, tables_dir):
    """Products left in carts, with an address for a reminder."""
    return marketing.abandoned_carts(clean(spark, tables_dir))


def guest_view_stitching_job(spark, tables_dir):
    """Every view with its user, found by the device's sign-ins if it was made signed out."""
    return marketing.guest_view_stitching(clean(spark, tables_dir))


# --- sessions, sketches, graphs and learning -----------------------------------


def clean_with_position(spark, tables_dir):
    return events.clean_views(view_messages(spark, tables_dir), keep_position=True)


def sessionize_views_job(spark, tables_dir):
    return sessions.sessionize_views(clean(spark, tables_dir))


def session_summary_job(spark, tables_dir):
    return sessions.session_summary(clean(spark, tables_dir))


def bounce_rate_job(spark, tables_dir):
    return sessions.bounce_rate(clean(spark, tables_dir))


def product_covisits_job(spark, tables_dir):
    session.shared_dir(spark)
    return sessions.product_covisits(clean(spark, tables_dir))


def next_product_transitions_job(spark, tables_dir):
    session.shared_dir(spark)
    return sessions.next_product_transitions(clean(spark, tables_dir))


def approx_daily_users_job(spark, tables_dir):
    return sketches.approx_daily_users(clean(spark, tables_dir))


def approx_product_reach_job(spark, tables_dir):
    return sketches.approx_product_reach(clean(spark, tables_dir))


def approx_top_products_job(spark, tables_dir):
    return sketches.approx_top_products(clean(spark, tables_dir))


def ingest_delay_quantiles_job(spark, tables_dir):
    return sketches.ingest_delay_quantiles(clean_with_position(spark, tables_dir))


def identity_clusters_job(spark, tables_dir):
    session.shared_dir(spark)
    return graph.identity_clusters(clean(spark, tables_dir))


def navigation_pagerank_job(spark, tables_dir):
    session.shared_dir(spark)
    return graph.navigation_pagerank(clean(spark, tables_dir))


def session_features_job(spark, tables_dir):
    """Length, views, products, event kinds, stage shares and bot flag of every session."""
    return learning.session_features(clean(spark, tables_dir))


def session_clusters_job(spark, tables_dir):
    session.shared_dir(spark)
    return learning.session_clusters(clean(spark, tables_dir))


def product_recommendations_job(spark, tables_dir):
    session.shared_dir(spark)
    return learning.product_recommendations(clean(spark, tables_dir))


# --- loads, publishing and streams ---------------------------------------------
# These jobs write below the session's shared folder (a new folder per run) and
# return what they stored, read back.


def _parquet_sink(spark, purpose):
    return ParquetStarSink(session.new_work_dir(spark, purpose))


def star_batch_load_job(spark, tables_dir):
    """Backfill the star from the whole local-topic export; return the stored facts."""
    sink = _parquet_sink(spark, "star_batch_load")
    written = loads.star_batch_load(view_messages(spark, tables_dir), sink)
    return sink.read(spark, "fact_view") if written else empty_like(batch_star(spark, tables_dir)["fact_view"])


def validated_star_load_job(spark, tables_dir):
    """Quarantine unusable records, load the rest; return the stored facts."""
    sink = _parquet_sink(spark, "validated_star_load")
    written, _ = loads.validated_star_load(view_messages(spark, tables_dir), sink, sink.path("quarantine"))
    return sink.read(spark, "fact_view") if written else empty_like(batch_star(spark, tables_dir)["fact_view"])


def landed_events_star_load_job(spark, tables_dir):
    """Load typed landed events through the star; return the stored facts."""
    sink = _parquet_sink(spark, "landed_star_load")
    written = loads.landed_star_load(landed_events(spark, tables_dir), sink)
    return sink.read(spark, "fact_view") if written else empty_like(batch_star(spark, tables_dir)["fact_view"])


def star_load_job(spark, tables_dir):
    """Load the local-topic export as micro-batch 7; return the write log."""
    sink = _parquet_sink(spark, "star_load")
    return loads.write_log(spark, loads.load_star_batch(curated(spark, tables_dir), 7, sink))


def star_files_export_job(spark, tables_dir):
    """Write batch 0 twice to per-batch Parquet folders; return rows stored per table."""
    sink = _parquet_sink(spark, "star_files_export")
    records = view_messages(spark, tables_dir)
    loads.star_batch_load(records, sink, batch_id=0)
    loads.star_batch_load(records, sink, batch_id=0)
    parts = [sink.read(spark, t).groupBy().agg(F.count(F.lit(1)).alias("rows_stored"))
             .select(F.lit(t).alias("table_name"), "rows_stored") for t in STAR_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def star_load_new_keys_job(spark, tables_dir):
    """Append the local topic to a copy of the stored warehouse: new dimension keys and all facts.

    Returns the rows appended per table.
    """
    sink = _parquet_sink(spark, "star_load_new_keys")
    for table, name in (("dim_user", "users"), ("dim_device", "devices"), ("fact_view", "views")):
        sink.write(table, warehouse(spark, tables_dir, name), 0)
    written = loads.load_into_warehouse(curated(spark, tables_dir), 1, sink)
    return spark.createDataFrame([(t, n) for _, t, n in written], "table_name STRING, appended_rows BIGINT")


def jdbc_append_job(spark, tables_dir):
    """Append the facts to an in-process Derby table over JDBC and read them back."""
    target = JdbcTarget(url=f"jdbc:derby:memory:clickstar_{uuid.uuid4().hex[:8]};create=true",
                        driver="org.apache.derby.jdbc.EmbeddedDriver")
    sink = JdbcStarSink(target)
    facts = fact_view_job(spark, tables_dir)
    sink.write("fact_view", facts, 0)
    types = dict(facts.dtypes)
    return sink.read(spark, "fact_view").select(*[F.col(c).cast(types[c]).alias(c) for c in FACT_VIEW_COLUMNS])


# Loads into a database take the topic in two batches, split at this record time.
SECOND_BATCH_FROM = "2026-03-16 00:00:00"


def database_star_load_job(spark, tables_dir):
    """Load the topic into an in-process database in two batches, storing no dimension key twice.

    Returns the stored facts with their date, user and device attributes.
    """
    sink = JdbcStarSink(JdbcTarget(url=f"jdbc:derby:memory:clickstar_{uuid.uuid4().hex[:8]};create=true",
                                   driver="org.apache.derby.jdbc.EmbeddedDriver"))
    records, later = view_messages(spark, tables_dir), F.col("timestamp") >= F.lit(SECOND_BATCH_FROM).cast("timestamp")
    for batch_id, part in enumerate((~later, later)):
        loads.load_into_database(events.curated_events(records.filter(part)), batch_id, sink)
    return wh.facts_with_dimensions({t: sink.read(spark, t) for t in STAR_TABLES})


def relay_to_star_job(spark, tables_dir):
    """Relay the external topic and load the star from the relayed one, by two programs; return the facts."""
    session.configure(spark)
    work = session.new_work_dir(spark, "relay_to_star")
    local, star_dir = {"folder": f"{work}/topic"}, f"{work}/star"
    programs.relay(spark, {"source": {"folder": stream_path(tables_dir, "source_records")}, "target": local,
                           "checkpoint": f"{work}/relay", "drain": True})
    programs.star(spark, {"source": local, "sink": {"parquet": star_dir}, "checkpoint": f"{work}/load", "drain": True})
    sink = ParquetStarSink(star_dir)
    return sink.read(spark, "fact_view") if sink.exists("fact_view") else empty_like(fact_view_job(spark, tables_dir))


def daily_report_tables_job(spark, tables_dir):
    """Store cleaned views once and the daily reports made from them; return all report rows."""
    session.configure(spark)
    store = ReportStore(spark, session.new_work_dir(spark, "daily_reports"))
    store.build(view_messages(spark, tables_dir))
    return store.rows()


# The stored reports are brought up to date with the records from this time on.
LAST_REPORTS_AT = "2026-03-29 00:00:00"


def late_day_restatement_job(spark, tables_dir):
    """Store the reports of earlier records, then restate the days that later ones touch; return their rows."""
    session.configure(spark)
    store = ReportStore(spark, session.new_work_dir(spark, "daily_reports"))
    records, new = view_messages(spark, tables_dir), F.col("timestamp") >= F.lit(LAST_REPORTS_AT).cast("timestamp")
    store.build(records.filter(~new))
    return store.rows(store.restate(records.filter(new), 1))


def dimension_repair_job(spark, tables_dir):
    """Append lost user and device rows to a copy of the warehouse; return them."""
    sink = _parquet_sink(spark, "dimension_repair")
    for table, name in (("dim_user", "users"), ("dim_device", "devices"), ("fact_view", "views")):
        sink.write(table, warehouse(spark, tables_dir, name), 0)
    return repair.repair_dimensions(sink, view_messages(spark, tables_dir), 1)


def named_dimensions_job(spark, tables_dir):
    """Store the product and store dimensions with their catalog names; return both as one list."""
    sink = _parquet_sink(spark, "named_dimensions")
    accepted, _ = events.split_messages(view_messages(spark, tables_dir))
    tables, catalog = star.build_star(events.curated_events(accepted)), spark.read.parquet(table_path(tables_dir, "catalog_changes"))
    parts = []
    for kind in ("product", "store"):
        sink.write(f"dim_{kind}", star.named_dimension(tables[f"dim_{kind}"], catalog, kind), 0)
        parts.append(sink.read(spark, f"dim_{kind}").select(
            F.lit(kind).alias("dimension"), F.col(f"{kind}_id").alias("key_value"), F.col(f"{kind}_name").alias("name")))
    return parts[0].unionByName(parts[1])


def customer_profiles_job(spark, tables_dir):
    """One profile per signed-in user from the stored warehouse and the local topic."""
    return profiles.customer_profiles(warehouse(spark, tables_dir, "views"), warehouse(spark, tables_dir, "users"), clean(spark, tables_dir))


def location_backfill_job(spark, tables_dir):
    """Store the location dimension and the stored facts with their location; return these with their place."""
    networks = spark.read.parquet(table_path(tables_dir, "ip_networks"))
    return locations.backfill_locations(warehouse(spark, tables_dir, "views"), networks, _parquet_sink(spark, "location_backfill"))


def publish_records_job(spark, tables_dir):
    """Publish every landed event keyed by device to a topic folder; return the records written."""
    folder = session.new_work_dir(spark, "publish_records")
    loads.publish_records(landed_events(spark, tables_dir), "product_view",
                          lambda recs, topic: write_topic(recs, topic, folder=folder))
    return spark.read.parquet(folder).select("key", "value")


def publish_with_counts_job(spark, tables_dir):
    """Republish the local-topic values, observing published and rejected counts."""
    folder = session.new_work_dir(spark, "publish_with_counts")
    published, rejected = loads.publish_with_counts(
        view_messages(spark, tables_dir), LOCAL_TOPIC, lambda recs, topic: write_topic(recs, topic, folder=folder))
    return spark.createDataFrame([(published, rejected)], "published BIGINT, rejected BIGINT")


def _stream_table(spark, tables_dir, name):
    session.configure(spark)
    return read_record_stream(spark, stream_path(tables_dir, name))


def kafka_source_job(spark, tables_dir):
    """Drain the local topic's record stream (file stand-in) and return every record row."""
    work = session.new_work_dir(spark, "kafka_source")
    query = (_stream_table(spark, tables_dir, "view_messages").writeStream.format("parquet")
             .option("path", f"{work}/records").option("checkpointLocation", f"{work}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.schema(RECORD_SCHEMA).parquet(f"{work}/records")


def topic_relay_job(spark, tables_dir):
    """Relay the external topic (file stand-in) to a local topic folder; return what was written."""
    work = session.new_work_dir(spark, "topic_relay")
    query = relay.start_relay(_stream_table(spark, tables_dir, "source_records"), f"{work}/checkpoint",
                              folder=f"{work}/topic", available_now=True)
    query.awaitTermination()
    return spark.read.parquet(f"{work}/topic").select("key", "value")


def star_stream_load_job(spark, tables_dir):
    """Stream the local topic into the star; return the stored facts."""
    work = session.new_work_dir(spark, "star_stream_load")
    sink = ParquetStarSink(f"{work}/star")
    query = star_stream.start_star_stream(_stream_table(spark, tables_dir, "view_messages"), sink,
                                          f"{work}/checkpoint", trigger_interval=None)
    query.awaitTermination()
    return sink.read(spark, "fact_view")


def stream_dim_upsert_job(spark, tables_dir):
    """Maintain a unique user dimension from the stream; return the rows appended."""
    work = session.new_work_dir(spark, "stream_dim_upsert")
    sink = ParquetStarSink(f"{work}/star")
    query = windows.start_user_upsert(_stream_table(spark, tables_dir, "view_messages"), sink,
                                      warehouse(spark, tables_dir, "users"), f"{work}/checkpoint")
    query.awaitTermination()
    return sink.read(spark, "dim_user")


def _replayed(spark, tables_dir, purpose, operator, schema):
    """Rows that a streaming ``operator`` appends over the local topic, replayed in record order."""
    records = view_messages(spark, tables_dir)
    work = session.new_work_dir(spark, purpose)

    def start():
        rows = operator(read_record_stream(spark, f"{work}/topic"))
        return (rows.writeStream.format("parquet").outputMode("append").option("path", f"{work}/out")
                .option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start())
    replay(records, f"{work}/topic", start)
    out = spark.createDataFrame([], schema)
    return out if records.isEmpty() else spark.read.schema(schema).parquet(f"{work}/out")


def windowed_view_counts_stream_job(spark, tables_dir):
    """10-minute view counts per store from the replayed topic."""
    return _replayed(spark, tables_dir, "windowed_view_counts", windows.windowed_view_counts,
                     "window_start TIMESTAMP, window_end TIMESTAMP, store_id INT, views BIGINT")


def streaming_dedup_job(spark, tables_dir):
    """The first copy of every event of the replayed topic."""
    return _replayed(spark, tables_dir, "streaming_dedup", windows.dedup_stream,
                     "original_id STRING, event_time TIMESTAMP, product_id STRING, device_id STRING, record_time TIMESTAMP")


def recommendation_response_stream_job(spark, tables_dir):
    """When each recommendation shown was answered by a click, or that it was not, from the replayed topic."""
    return _replayed(spark, tables_dir, "recommendation_responses", responses.recommendation_responses,
                     "device_id STRING, original_id STRING, shown_at TIMESTAMP, clicked_at TIMESTAMP")
