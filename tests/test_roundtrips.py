import json
import math
from collections import Counter

from pyspark.sql import functions as F

from clickstar import jobs
from clickstar.operators import events
from clickstar.schema import RAW_FIELDS, RECORD_COLUMNS


def test_decode_keeps_bytes(spark, odd):
    recs = jobs.view_messages(spark, odd)
    decoded = events.decode_payload(recs).select("partition", "offset", F.col("payload").cast("binary").alias("b"))
    joined = recs.join(decoded, ["partition", "offset"])
    assert joined.filter(~F.col("value").eqNullSafe(F.col("b"))).count() == 0
    assert decoded.count() == recs.count()


def test_kafka_source_returns_every_record(spark, odd):
    got = jobs.kafka_source_job(spark, odd)
    want = jobs.view_messages(spark, odd)
    assert got.columns == RECORD_COLUMNS
    assert Counter(tuple(r) for r in got.collect()) == Counter(tuple(r) for r in want.collect())


def test_encoded_events_equal_their_rows(spark, sf01):
    enc = jobs.encode_payload_job(spark, sf01).collect()
    raw = jobs.landed_events(spark, sf01)
    rows = raw.collect()
    by_id = Counter(r.id for r in rows)
    assert len(enc) == len(rows)
    lookup = {r.id: r for r in rows if by_id[r.id] == 1}
    checked = 0
    for e in enc:
        r = lookup.get(e.id)
        if r is None:
            continue
        data = json.loads(e.event_bytes)
        assert list(data) == RAW_FIELDS
        for name in RAW_FIELDS:
            v = r[name]
            if name == "time_stamp":
                assert data[name] == (None if v is None or math.isnan(v) else v)
            elif name == "option":
                assert data[name] == (None if v is None else [None if o is None else o.asDict() for o in v])
            else:
                assert data[name] == v
        ts = r.time_stamp
        assert (e.time_bytes is None) == (ts is None or math.isnan(ts))
        if e.time_bytes is not None:
            assert json.loads(e.time_bytes) == ts
        assert e.id_bytes == (None if r._id is None else r._id.encode())
        checked += 1
    assert checked > 0.9 * len(rows)


def test_relay_output_and_dead_letters_partition_the_input(spark, odd):
    relayed = jobs.topic_relay_job(spark, odd).count()
    src = jobs.source_records(spark, odd)
    dead_rows = src.filter(F.col("value").isNull() | ~F.is_valid_utf8(F.col("value").cast("string"))).count()
    assert relayed + dead_rows == src.count()
