import datetime as dt
import os

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from clickstar.operators import events
from clickstar.schema import CURATED_COLUMNS, RAW_FIELDS, RECORD_SCHEMA
from clickstar.sources.topics import read_records
from tests import rules


def records_of(spark, payloads, start=None):
    """Record rows around the given payloads; the payloads are made up for the test."""
    start = start or dt.datetime(2026, 3, 2, 12, 0)
    rows = [(None, p if p is None or isinstance(p, bytes) else p.encode("utf-8"), "data-output-topic", 0, i,
             start + dt.timedelta(seconds=i), 0) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, RECORD_SCHEMA)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_validation_matches_strict_json(spark, scale):
    path = os.path.join(os.environ["TEST_DATA_DIR"], scale, "view_messages.parquet")
    table = pq.read_table(path, columns=["partition", "offset", "value"]).to_pandas()
    want = {(r.partition, r.offset): rules.rejection_reason(r.value) for r in table.itertuples()}
    got = {(r.partition, r.offset): r.reason
           for r in events.validate_messages(read_records(spark, path)).collect()}
    assert got == want


def test_validation_edge_cases(spark):
    payloads = [None, b"\xc3\x28", "", "   ", '{"a":', "{'a':1}", '{"a":NaN}', "null", " null ", "7", "[1]",
                '"text"', '{"a":1} x', "true false", '{"a":1}', '{"a":1}\u2028', ' [1] ',
                '{"a":1}}', '{} {}', '[1]]', '{"a":"}"}', '{"a":"\\\"}"}', '[[1],[2]]', '{"a":[{"b":"["}]}', '{"a":1,"a":null}']
    reasons = [r.reason for r in events.validate_messages(records_of(spark, payloads)).orderBy("offset").collect()]
    assert reasons == [rules.rejection_reason(p if p is None or isinstance(p, bytes) else p.encode())
                       for p in payloads]


def test_split_messages_adds_up(spark, sf01):
    recs = read_records(spark, os.path.join(sf01, "view_messages.parquet"))
    accepted, rejected = events.split_messages(recs)
    assert accepted.count() + rejected.count() == recs.count()
    assert rejected.filter(F.col("reason").isNull()).count() == 0


def test_parse_events_field_rules(spark):
    payloads = [
        '{"_id":"a","time_stamp":"1704067200123","recommendation":"true","store_id":7,"user_id_db":1.0}',
        '{"_id":"b","option":"","ip":{"x":[1, 2]},"current_url":true}',
        '{"_id":"c","option":{"option_label":"x"},"Product_Id":"9","session_hint":"s"}',
        "{'_id':'d','time_stamp':1704067200123.5}",
        '{"_id":"e","time_stamp":NaN}',
        '[{"_id":"f"}]', "null", "", None, '{"_id":"g",', "42",
        '{"_id":"\\u00e9","product_id":null,"option":[{"option_label":"c","value_label":null}, null]}',
    ]
    rows = events.parse_events(records_of(spark, payloads)).orderBy("offset").collect()
    assert rows[0]._id == "a" and rows[0].time_stamp is None and rows[0].recommendation is None
    assert rows[0].store_id == "7" and rows[0].user_id_db == "1.0"
    assert rows[1].option is None and rows[1].ip == '{"x":[1,2]}' and rows[1].current_url == "true"
    assert rows[2]._id == "c" and rows[2].option is None and rows[2].product_id is None
    assert rows[3]._id == "d" and rows[3].time_stamp == 1704067200123.5
    assert rows[4].time_stamp != rows[4].time_stamp
    for r in rows[5:11]:
        assert all(r[n] is None for n in RAW_FIELDS), r
    assert rows[11]._id == "é" and rows[11].product_id is None
    assert rows[11].option[0].option_label == "c" and rows[11].option[1] is None
    assert len(rows) == len(payloads)


def test_normalized_and_curated_columns(spark):
    recs = records_of(spark, ['{"_id":"a","time_stamp":1704067200123,"option":[],"id":"5"}'])
    norm = events.normalize_events(events.parse_events(recs, keep=())).first()
    assert norm.original_id == "a" and norm.id == "5" and norm.option_json == "[]"
    assert norm.event_time == dt.datetime(2024, 1, 1, 0, 0, 0, 123000)
    assert events.curated_events(recs).columns == CURATED_COLUMNS


def _brute_force_clean(path):
    """clean_views stated with pandas: validate in Python, keep the earliest copy per id."""
    t = pq.read_table(path).to_pandas()
    t = t.drop_duplicates(subset=["topic", "partition", "offset"])
    return t[[rules.is_object(v) for v in t["value"]]]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_clean_views_against_brute_force(spark, scale):
    path = os.path.join(os.environ["TEST_DATA_DIR"], scale, "view_messages.parquet")
    kept = _brute_force_clean(path)
    recs = read_records(spark, path)
    cur = events.curated_events(recs, keep=("partition", "offset", "timestamp")).toPandas()
    cur = cur.drop_duplicates(subset=["partition", "offset"]).merge(kept[["partition", "offset"]],
                                                                    on=["partition", "offset"])
    with_id = cur[cur["original_id"].notna()].sort_values(["timestamp", "partition", "offset"])
    first = with_id.drop_duplicates(subset=["original_id"], keep="first")
    want = pd.concat([first, cur[cur["original_id"].isna()]])
    got = events.clean_views(recs, keep_position=True).toPandas()
    assert sorted(zip(got["partition"], got["offset"])) == sorted(zip(want["partition"], want["offset"]))
    assert list(got.columns[:21]) == CURATED_COLUMNS + ["record_time"]


def test_record_dedup_and_redeliveries(spark, sf01):
    path = os.path.join(sf01, "view_messages.parquet")
    recs = read_records(spark, path)
    t = pq.read_table(path).to_pandas()
    assert events.record_dedup(recs).count() == len(t.drop_duplicates(subset=["topic", "partition", "offset"]))
    parsed = events.parse_events(recs, keep=("partition", "offset", "timestamp")).select(
        "partition", "offset", "timestamp", "_id").distinct().toPandas()
    parsed = parsed[parsed["_id"].notna()].sort_values(["timestamp", "partition", "offset"])
    counts = parsed.groupby("_id").size()
    firsts = parsed.drop_duplicates("_id").set_index("_id")
    want = {i: (int(n), int(firsts.loc[i, "partition"]), int(firsts.loc[i, "offset"]))
            for i, n in counts.items() if n >= 2}
    got = {r.original_id: (r.copies, r.first_partition, r.first_offset)
           for r in events.redelivery_report(recs).collect()}
    assert got == want and len(got) > 0


def test_only_a_bare_nan_is_a_number(spark):
    from clickstar.operators.events import parse_events
    values = ['"NaN"', "NaN", '"Infinity"', '"12"', "12", "null"]
    rows = [(i, 0, ('{"time_stamp": %s, "id": "x"}' % v).encode()) for i, v in enumerate(values)]
    got = parse_events(spark.createDataFrame(rows, "offset long, partition int, value binary")).orderBy("offset").collect()
    assert [str(r["time_stamp"]) for r in got] == ["None", "nan", "None", "None", "12.0", "None"] and {r["id"] for r in got} == {"x"}
