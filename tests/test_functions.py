import datetime as dt
import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clickstar.functions import agents, keys, payload, time as timefn, urls
from tests import rules

KEY_CASES = [
    ("12", 12), (" 12 ", 12), ("12.7", 12), ("007", 7), ("+7", 7), ("-5", -5), (".5", 0), (".", 0),
    (None, 42), ("42", 42), ("", 142593372), ("abc", 1322437556), ("sku-9", 787397620),
    ("1e3", 1898875834), ("2147483648", 1159393961), ("é", 2119106806), ("-2147483648", -2147483648),
    ("\t9\x0b", 9), ("1 2", None), ("+", None), ("0x10", None),
]


def test_surrogate_key_cases(spark, ansi):
    df = spark.createDataFrame([(t,) for t, _ in KEY_CASES], "t string")
    got = {r.t: r.k for r in df.select("t", keys.surrogate_key(F.col("t")).alias("k")).collect()}
    for text, want in KEY_CASES:
        assert got[text] == (want if want is not None else rules.surrogate_key(text)), text


def test_null_preserving_key(spark):
    df = spark.createDataFrame([(None,), ("42",), ("x",)], "t string")
    got = [r.k for r in df.select(keys.surrogate_key(F.col("t"), null_preserving=True).alias("k")).collect()]
    assert got == [None, 42, rules.surrogate_key("x")]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(max_size=12), min_size=1, max_size=40))
def test_surrogate_key_matches_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select("t", keys.surrogate_key(F.col("t")).alias("k")).collect()
    for r in rows:
        assert r.k == rules.surrogate_key(r.t), repr(r.t)


def test_view_id_cases(spark, ansi):
    t = dt.datetime(2024, 1, 6, 23, 59, 59, 999000)
    rows = [("evt-1", "9.9.9.9", t), (None, "10.0.0.1", t), (None, "10.0.0.1", None), (None, None, None)]
    df = spark.createDataFrame(rows, "oid string, ip string, t timestamp")
    got = [r.v for r in df.select(keys.view_id(F.col("oid"), F.col("ip"), F.col("t")).alias("v")).collect()]
    assert got == [516779415, 261610416, 1443588857, 142593372]


def test_view_id_trims_fraction_zeros(spark):
    t = dt.datetime(2024, 1, 1, 0, 0, 0, 120000)
    df = spark.createDataFrame([(None, "a", t)], "oid string, ip string, t timestamp")
    got = df.select(keys.view_id(F.col("oid"), F.col("ip"), F.col("t")).alias("v")).first().v
    assert got == rules.positive_hash("a-2024-01-01 00:00:00.12")


TIME_CASES = [
    (1704067200123.0, dt.datetime(2024, 1, 1, 0, 0, 0, 123000), 20240101, False, 1704067200000),
    (1704585599999.0, dt.datetime(2024, 1, 6, 23, 59, 59, 999000), 20240106, True, 1704585599000),
    (1704067200.0, dt.datetime(1970, 1, 20, 17, 21, 7, 200000), 19700120, False, 1704067000),
    (-500.0, dt.datetime(1969, 12, 31, 23, 59, 59, 500000), 19691231, False, -1000),
    (None, None, None, None, None),
    (float("nan"), None, None, None, None),
    (float("inf"), None, None, None, None),
    (1e300, None, None, None, None),
]


def test_time_conversions(spark, ansi):
    df = spark.createDataFrame([(c[0],) for c in TIME_CASES], "ms double")
    t = timefn.epoch_to_timestamp(F.col("ms"))
    rows = df.select(t.alias("t"), timefn.date_key(t).alias("d"), timefn.is_weekend(t).alias("w"),
                     timefn.epoch_millis_floor(t).alias("f")).collect()
    for r, (_, t_want, d_want, w_want, f_want) in zip(rows, TIME_CASES):
        assert (r.t, r.d, r.w, r.f) == (t_want, d_want, w_want, f_want)


def test_calendar_parts_null(spark):
    df = spark.createDataFrame([(None,), (dt.datetime(2024, 1, 7, 5, 0),)], "t timestamp")
    parts = timefn.calendar_parts(F.col("t"))
    rows = df.select(*[c.alias(n) for n, c in parts.items()]).collect()
    assert all(v is None for v in rows[0])
    assert rows[1].asDict() == {"full_date": dt.date(2024, 1, 7), "hour": 5, "day": 7, "month": 1,
                                "year": 2024, "dow": 1}


def test_local_time_offset(spark):
    t = dt.datetime(2026, 3, 2, 2, 17, 34, 638000)
    rows = [("2026-03-02 05:17:34", t, 180), ("2026-03-01 21:10:00", t, -315), ("2026-03-02 02:25:04", t, 15),
            ("2026-03-02 02:24:59", t, 0), ("2026-03-02T05:17:34", t, None), (None, t, None),
            ("2026-02-30 01:00:00", t, None)]
    df = spark.createDataFrame(rows, "lt string, t timestamp, want int")
    got = df.select("want", timefn.local_time_offset(F.col("lt"), F.col("t")).alias("o")).collect()
    assert [r.o for r in got] == [r.want for r in got]


UA = [
    ("Mozilla/5.0 (Windows NT 10.0) Chrome/120.0 Safari/537.36", "Chrome"),
    ("Mozilla/5.0 (Linux; Android 14) Chrome/120.0 Mobile Safari/537.36", "Chrome Mobile"),
    ("Mozilla/5.0 (Macintosh) Version/17.1 Safari/605.1.15", "Safari"),
    ("Mozilla/5.0 (iPhone) Version/17.1 Mobile/15E148 Safari/604.1", "Mobile Safari"),
    ("Mozilla/5.0 (X11; Linux x86_64) Gecko/20100101 Firefox/121.0", "Firefox"),
    ("Mozilla/5.0 (Windows NT 10.0) Chrome/120.0 Safari/537.36 Edg/120.0", "Edge"),
    ("Mozilla/5.0 (Windows NT 10.0) Chrome/120.0 Safari/537.36 OPR/106.0", "Opera"),
    ("Mozilla/5.0 (compatible; Googlebot/2.1)", "Googlebot"),
    ("unknown-client", "Other"),
    ("", "Other"),
    (None, None),
]


def test_browser_family(spark):
    df = spark.createDataFrame([(u,) for u, _ in UA], "ua string")
    got = [r.f for r in df.select(agents.browser_family(F.col("ua")).alias("f")).collect()]
    assert got == [f for _, f in UA]
    plan = df.select(agents.browser_family(F.col("ua")))._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_device_profile_rules(spark):
    rows = [("Mozilla/5.0 (iPad; CPU OS 17_0 like Mac OS X) Mobile/15E148", "1024x768", "iOS", "tablet"),
            ("Mozilla/5.0 (compatible; ShopWatchBot/3.2)", "1280x720", "Other", "bot"),
            ("Mozilla/5.0 (Windows NT 10.0; Win64; x64) Chrome/120.0", "390x844", "Windows", "mobile"),
            ("Mozilla/5.0 (Macintosh; Intel Mac OS X 10_15_7) Safari/605.1.15", "1440x900", "macOS", "desktop"),
            ("Mozilla/5.0 (X11; Linux x86_64) Firefox/121.0", None, "Linux", "desktop"),
            (None, "390x844", None, None)]
    df = spark.createDataFrame(rows, "ua string, res string, os string, dt string")
    got = df.select(agents.operating_system(F.col("ua")).alias("o"),
                    agents.device_type(F.col("ua"), F.col("res")).alias("t")).collect()
    assert [(r.o, r.t) for r in got] == [(r[2], r[3]) for r in rows]


def test_url_parts(spark):
    rows = [("https://Shop.Example.com:443/p/1?x=1#f", "shop.example.com", "https://Shop.Example.com:443/p/1"),
            ("android-app://net.example.social/", "net.example.social", "android-app://net.example.social/"),
            ("no-scheme.example.com/x", "", "no-scheme.example.com/x"),
            ("https:///path", "", "https:///path")]
    df = spark.createDataFrame([(r[0],) for r in rows], "u string")
    got = df.select(urls.url_host(F.col("u")).alias("h"), urls.page_of(F.col("u")).alias("p")).collect()
    assert [(r.h, r.p) for r in got] == [(r[1], r[2]) for r in rows]
    hosts = spark.createDataFrame([(None,), ("x",), ("http://A.b/",)], "u string") \
        .select(urls.referrer_host(F.col("u")).alias("h")).collect()
    assert [r.h for r in hosts] == ["(direct)", "(unparsed)", "a.b"]


def test_encode_payload_types(spark):
    import json
    from pyspark.sql import types as T
    df = spark.createDataFrame([(b"\x00\x01", "é", 1.5, True, ["a", None]),
                                (None, None, float("nan"), None, None)],
                               "b binary, s string, d double, f boolean, a array<string>")
    types = {f.name: f.dataType for f in df.schema.fields}
    rows = df.select(*[payload.encode_payload(F.col(n), types[n]).alias(n) for n in df.columns]).collect()
    assert rows[0].b == b"\x00\x01" and rows[0].s == "é".encode()
    assert json.loads(rows[0].d) == 1.5 and json.loads(rows[0].f) is True
    assert json.loads(rows[0].a) == ["a", None]
    assert all(v is None for v in rows[1])
    assert isinstance(types["d"], T.DoubleType)


def test_options_to_json(spark):
    df = spark.createDataFrame(
        [([("color", "1", None, "7"), None, ("q\"\\\n", "2", "é", "8")],), ([],), (None,)],
        "o array<struct<option_label:string,option_id:string,value_label:string,value_id:string>>")
    got = [r.j for r in df.select(payload.options_to_json(F.col("o")).alias("j")).collect()]
    assert got[0] == ('[{"option_label":"color","option_id":"1","value_id":"7"},null,'
                      '{"option_label":"q\\"\\\\\\n","option_id":"2","value_label":"é","value_id":"8"}]')
    assert got[1:] == ["[]", None]


def test_lenient_int_never_raises_under_ansi(spark, ansi):
    texts = ["9" * 30, "-" + "9" * 30, "１２", "12abc", "  ", "-0", "+.9"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.k for r in df.select(keys.surrogate_key(F.col("t")).alias("k")).collect()]
    assert got == [rules.surrogate_key(t) for t in texts]
    assert not any(isinstance(v, float) and math.isnan(v) for v in got)


def test_wide_view_id(spark, sf01):
    from clickstar import jobs
    cur = jobs.curated(spark, sf01)
    ids = cur.select(keys.view_id(F.col("original_id"), F.col("ip"), F.col("event_time"), wide=True).alias("v"),
                     keys.view_id_source(F.col("original_id"), F.col("ip"), F.col("event_time")).alias("s"))
    assert dict(ids.dtypes)["v"] == "bigint"
    assert ids.select("s").distinct().count() == ids.select("s", "v").distinct().count() == \
        ids.select("v").distinct().count()


def test_texts_with_more_than_one_json_value_are_rejected(spark):
    from clickstar.functions.payload import is_strict_json
    texts = ['{"a":1}', ' "a" ', "1", "null", '"a" "b"', '"a","b"', '{"a":1}}', "{} {}", "1],[2", '1,"w":2', "", "{'a':1}"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", is_strict_json(F.col("t")).alias("ok"))
    assert [r["t"] for r in rows.collect() if r["ok"]] == texts[:4]


def test_the_year_10000_is_out_of_range(spark):
    from clickstar.functions.time import epoch_to_timestamp
    row = spark.range(1).select(epoch_to_timestamp(F.lit(253402300800000.0)).isNull().alias("none")).first()
    assert row["none"]
