import json
import os
from collections import Counter, defaultdict

import pandas as pd
import pyarrow.parquet as pq
import pytest

from clickstar import jobs
from clickstar.schema import RAW_FIELDS
from tests import rules


@pytest.fixture(scope="module")
def records(sf01):
    t = pq.read_table(os.path.join(sf01, "view_messages.parquet")).to_pandas()
    return t.drop_duplicates(subset=["topic", "partition", "offset"])


def json_type(v):
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, (int, float)):
        return "number"
    if isinstance(v, str):
        return "string"
    return "array" if isinstance(v, list) else "object"


def test_quarantine_stats(spark, sf01, records):
    records = records.assign(hour=records["timestamp"].dt.floor("h").dt.tz_localize(None),
                             reason=[rules.rejection_reason(v) for v in records["value"]])
    totals = records.groupby("hour").size()
    rejected = records[records["reason"].notna()].groupby(["hour", "reason"]).size()
    got = {(pd.Timestamp(r.hour), r.reason): (r.rejected, r.share) for r in jobs.quarantine_stats_job(spark, sf01).collect()}
    assert set(got) == set(rejected.index)
    for (hour, reason), n in rejected.items():
        assert got[(hour, reason)][0] == n
        assert abs(got[(hour, reason)][1] - n / totals[hour]) < 1e-12


def test_field_types_and_unknown_fields(spark, sf01, records):
    objects = [json.loads(v.decode()) for v in records["value"] if rules.is_object(v)]
    drift = Counter((k, json_type(v)) for o in objects for k, v in o.items() if k in RAW_FIELDS)
    got = {(r.field, r.json_type): r.messages for r in jobs.field_type_drift_job(spark, sf01).collect()}
    assert got == dict(drift)
    unknown = Counter(k for o in objects for k in o if k not in RAW_FIELDS)
    assert {r.field: r.messages for r in jobs.unknown_fields_job(spark, sf01).collect()} == dict(unknown)


def test_late_arrivals_and_anomalies(spark, sf01):
    v = jobs.clean(spark, sf01).toPandas()
    v = v[v["event_time"].notna()]
    delay = (v["record_time"] - v["event_time"]).dt.total_seconds()
    got = {r.event_date: r for r in jobs.late_arrivals_job(spark, sf01).collect()}
    for day, g in v.groupby(v["event_time"].dt.date):
        d = delay[g.index]
        assert got[day].events == len(g) and got[day].late == int((d > 3600).sum())
        positive = d[d > 0]
        want = None if positive.empty else int(positive.max() // 1)
        assert got[day].max_delay_seconds == want
    anomalies = jobs.time_unit_anomalies_job(spark, sf01).toPandas()
    before = (v["event_time"] < pd.Timestamp("2000-01-01")).sum()
    ahead = (v["event_time"] > v["record_time"] + pd.Timedelta(minutes=5)).sum()
    assert Counter(anomalies["anomaly"]) == Counter({"before_2000": before, "ahead_of_arrival": ahead})


def test_key_collisions_and_null_audit(spark, sf01):
    v = jobs.clean(spark, sf01).toPandas()
    want = {}
    for dim, col in (("product", "product_id"), ("store", "store_id"), ("user", "user_id_db"), ("device", "device_id")):
        texts = defaultdict(set)
        rows = Counter()
        for t in v[col]:
            t = None if pd.isna(t) else t
            k = rules.surrogate_key(t)
            texts[k].add(t)
            rows[k] += 1
        for k, ts in texts.items():
            if len(ts) >= 2:
                want[(dim, k)] = (len(ts), rows[k])
    got = {(r.dimension, r.key_value): (r.raw_texts, r.rows) for r in jobs.key_collisions_job(spark, sf01).collect()}
    assert got == want
    cur = jobs.curated(spark, sf01).toPandas()
    audit = {r.dimension: r for r in jobs.null_key_audit_job(spark, sf01).collect()}
    for dim, col in (("product", "product_id"), ("store", "store_id"), ("user", "user_id_db"), ("device", "device_id")):
        ids = [None if pd.isna(t) else t for t in cur[col]]
        assert audit[dim].null_ids == sum(t is None for t in ids)
        assert audit[dim].real_42 == sum(t is not None and rules.surrogate_key(t) == 42 for t in ids)
        assert audit[dim].empty_ids == sum(t is not None and rules.blank(t) for t in ids)
        assert audit[dim].all_rows == len(ids)
