import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from clickstar import jobs
from clickstar.plans import loads
from clickstar.schema import STAR_TABLES
from clickstar.sources.sinks import ParquetStarSink
from clickstar.sources.topics import KafkaSettings, read_record_stream, sink_options, source_options
from clickstar.streaming import star_stream


def multiset(df):
    return sorted(tuple("" if v is None else v for v in r) for r in df.collect())


def test_batch_load_writes_dimensions_first_and_counts(spark, odd):
    sink = ParquetStarSink(tempfile.mkdtemp())
    written = loads.star_batch_load(jobs.view_messages(spark, odd), sink)
    assert [t for _, t, _ in written] == STAR_TABLES
    star_tables = jobs.batch_star(spark, odd)
    for _, table, rows in written:
        assert rows == star_tables[table].count() == sink.read(spark, table).count()


def test_empty_batch_writes_nothing(spark, sf01):
    sink = ParquetStarSink(tempfile.mkdtemp())
    assert loads.load_star_batch(jobs.curated(spark, sf01).limit(0), 3, sink) == []
    assert not any(sink.exists(t) for t in STAR_TABLES)


def test_rerun_replaces_batch_output(spark, sf01):
    rows = {r.table_name: r.rows_stored for r in jobs.star_files_export_job(spark, sf01).collect()}
    report = {r.table_name: r.rows for r in jobs.star_schema_job(spark, sf01).collect()}
    assert rows == report


def test_failed_write_stops_the_load(spark, sf01):
    class Broken(ParquetStarSink):
        def write(self, table, df, batch_id):
            if table == "dim_user":
                raise IOError("disk full")
            super().write(table, df, batch_id)

    sink = Broken(tempfile.mkdtemp())
    with pytest.raises(IOError):
        loads.load_star_batch(jobs.curated(spark, sf01), 1, sink)
    assert sink.exists("dim_store") and not sink.exists("dim_device") and not sink.exists("fact_view")


def test_validated_load_adds_up(spark, sf01):
    sink = ParquetStarSink(tempfile.mkdtemp())
    recs = jobs.view_messages(spark, sf01)
    written, quarantined = loads.validated_star_load(recs, sink, sink.path("quarantine"))
    facts = dict((t, n) for _, t, n in written)["fact_view"]
    assert facts + quarantined == recs.count()
    q = spark.read.parquet(sink.path("quarantine"))
    assert {r.reason for r in q.select("reason").distinct().collect()} <= {
        "null_payload", "invalid_utf8", "invalid_json", "json_null"}


def test_new_keys_load_is_idempotent(spark, sf01):
    sink = ParquetStarSink(tempfile.mkdtemp())
    users = jobs.warehouse(spark, sf01, "users")
    devices = jobs.warehouse(spark, sf01, "devices")
    empty = {t: jobs.batch_star(spark, sf01)[t].limit(0) for t in ("dim_product", "dim_store", "dim_date")}
    stored = {"dim_user": loads.stored_dimension(sink, users, "dim_user"),
              "dim_device": loads.stored_dimension(sink, devices, "dim_device"),
              **{t: loads.stored_dimension(sink, df, t) for t, df in empty.items()}}
    cur = jobs.curated(spark, sf01)
    first = {t: n for _, t, n in loads.load_star_batch(cur, 0, sink, mode=loads.NEW_KEYS, stored=stored)}
    assert first["dim_user"] == jobs.dim_user_new_keys_job(spark, sf01).count()
    replay = {t: n for _, t, n in loads.load_star_batch(cur, 0, sink, mode=loads.NEW_KEYS, stored=stored)}
    assert replay == first
    second = {t: n for _, t, n in loads.load_star_batch(cur, 1, sink, mode=loads.NEW_KEYS, stored=stored)}
    assert all(second[t] == 0 for t in ("dim_product", "dim_store", "dim_user", "dim_device", "dim_date"))
    assert second["fact_view"] == cur.count()


def test_warehouse_load_appends_new_keys_and_all_facts(spark, odd):
    sink = ParquetStarSink(tempfile.mkdtemp())
    stored = {"dim_user": "users", "dim_device": "devices", "fact_view": "views"}
    before = {table: jobs.warehouse(spark, odd, name) for table, name in stored.items()}
    for table, df in before.items():
        sink.write(table, df, 0)
    cur = jobs.curated(spark, odd)
    first, second = ({t: n for _, t, n in loads.load_into_warehouse(cur, batch, sink)} for batch in (1, 2))
    assert first == {r.table_name: r.appended_rows for r in jobs.star_load_new_keys_job(spark, odd).collect()}
    assert first["dim_user"] == jobs.dim_user_new_keys_job(spark, odd).count()
    assert first["dim_device"] == jobs.dim_device_new_keys_job(spark, odd).count()
    assert second == {t: cur.count() if t == "fact_view" else 0 for t in STAR_TABLES}
    for table, df in before.items():
        assert sink.read(spark, table).count() == df.count() + first[table] + second[table]


def test_stream_equals_batch(spark, sf01):
    got = jobs.star_stream_load_job(spark, sf01)
    assert multiset(got) == multiset(jobs.fact_view_job(spark, sf01))


def test_stream_in_several_batches_equals_batch(spark, sf01):
    work = tempfile.mkdtemp()
    recs = jobs.view_messages(spark, sf01)
    recs.repartition(5, "partition").write.parquet(f"{work}/topic")
    sink = ParquetStarSink(f"{work}/star")
    stream = read_record_stream(spark, f"{work}/topic", max_files_per_trigger=2)
    star_stream.start_star_stream(stream, sink, f"{work}/cp", trigger_interval=None).awaitTermination()
    assert multiset(sink.read(spark, "fact_view")) == multiset(jobs.fact_view_job(spark, sf01))
    batches = spark.read.parquet(sink.path("fact_view")).select("batch_id").distinct().count()
    assert batches >= 2


def test_kafka_settings_mask_secrets():
    plain = KafkaSettings("b:9092")
    assert "kafka.sasl.jaas.config" not in source_options(plain, "t")
    sasl = KafkaSettings("b:9093", "SASL_SSL", username='u"x', password='p"w\\')  # made-up credentials
    opts = source_options(sasl, "t", max_offsets_per_trigger=100)
    assert opts["startingOffsets"] == "earliest" and opts["failOnDataLoss"] == "false"
    assert opts["maxOffsetsPerTrigger"] == "100" and opts["subscribe"] == "t"
    assert 'username="u\\"x"' in opts["kafka.sasl.jaas.config"]
    assert 'password="p\\"w\\\\"' in opts["kafka.sasl.jaas.config"]
    assert "p\"w" not in str(sasl) and "p\"w" not in repr(sasl)
    out = sink_options(sasl, "o")
    assert out["kafka.acks"] == "all" and out["kafka.enable.idempotence"] == "true"
    assert out["kafka.compression.type"] == "snappy" and out["topic"] == "o"


def test_publish_with_counts_adds_up(spark, sf01):
    row = jobs.publish_with_counts_job(spark, sf01).first()
    recs = jobs.view_messages(spark, sf01)
    assert row.published + row.rejected == recs.count()
    assert row.rejected == recs.filter(F.col("value").isNull()).count()


def test_publish_records_values_are_json(spark, sf01):
    import json
    got = jobs.publish_records_job(spark, sf01).collect()
    landed = jobs.landed_events(spark, sf01).collect()
    assert len(got) == len(landed)
    sample = [json.loads(r.value) for r in got[:50]]
    assert all(len(s) == 21 for s in sample)


def test_relay_skips_undecodable(spark, sf01):
    got = jobs.topic_relay_job(spark, sf01)
    dead = jobs.relay_dead_letters_job(spark, sf01).count()
    src = jobs.source_records(spark, sf01)
    relayed = src.filter(F.col("value").isNotNull() & F.is_valid_utf8(F.col("value").cast("string")))
    assert got.filter(F.col("key").isNotNull()).count() == 0
    assert multiset(got.select("value")) == multiset(relayed.select("value"))
    assert dead == src.filter(~(F.col("value").isNotNull() & F.is_valid_utf8(F.col("value").cast("string")))) \
        .select("partition", "offset").distinct().count()


def test_rerun_without_rows_and_a_folder_given_as_url(spark, tmp_path):
    from clickstar.sources.sinks import ParquetStarSink
    sink = ParquetStarSink(f"file://{tmp_path}")
    assert not sink.exists("dim_user")
    rows = spark.range(3)
    sink.write("dim_user", rows.limit(0), 0)
    sink.write("dim_user", rows, 1)
    assert sink.exists("dim_user") and sink.read(spark, "dim_user").count() == 3
    assert sink.read(spark, "dim_user", before_batch=1).count() == 0
    sink.write("dim_user", rows.limit(0), 1)
    assert sink.read(spark, "dim_user").count() == 0
