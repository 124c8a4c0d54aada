import datetime as dt


from clickstar import jobs
from clickstar.operators import events, star
from clickstar.schema import CURATED_COLUMNS, DIMENSION_COLUMNS, FACT_VIEW_COLUMNS
from tests import rules

T0 = dt.datetime(2026, 3, 2, 10, 0)


def curated_rows(spark, rows):
    """Curated events from (original_id, minutes after T0 or None, user, email, device, resolution, product)."""
    full = []
    for oid, minutes, user, email, device, res, product in rows:
        t = None if minutes is None else T0 + dt.timedelta(minutes=minutes)
        rec = dict.fromkeys(CURATED_COLUMNS)
        rec.update(original_id=oid, event_time=t, user_id_db=user, email_address=email, device_id=device,
                   resolution=res, product_id=product, store_id="3", ip="10.0.0.1", user_agent="ua")
        full.append(tuple(rec[c] for c in CURATED_COLUMNS))
    schema = ", ".join(f"{c} {'timestamp' if c == 'event_time' else 'boolean' if c == 'recommendation' else 'string'}"
                       for c in CURATED_COLUMNS)
    return spark.createDataFrame(full, schema)


def test_dimension_survivors_are_deterministic(spark):
    rows = [("a", 5, "7", "late@x", "d1", "800x600", "1"),
            ("b", 1, "7", "Early@X ", "d1", "390x844", "1"),
            ("c", 1, "7", None, "d1", "1920x1080", "2"),
            ("d", None, "7", "none@x", "d1", "1x1", None),
            ("e", None, None, "guest@x", None, None, "42"),
            ("f", 3, " 007 ", "pad@x", "d2", None, "x")]
    tables = star.build_star(curated_rows(spark, rows))
    users = {r.user_id: r.email_address for r in tables["dim_user"].collect()}
    assert users == {7: None, 42: "guest@x"}
    devices = {r.device_id: (r.raw_device_id, r.resolution) for r in tables["dim_device"].collect()}
    assert devices[rules.surrogate_key("d1")] == ("d1", "1920x1080")
    assert devices[42] == (None, None)
    assert sorted(r.product_id for r in tables["dim_product"].collect()) == sorted(
        {1, 2, 42, rules.surrogate_key("x")})
    dates = tables["dim_date"].collect()
    assert sorted((r.date_id, r.hour) for r in dates if r.date_id) == [(20260302, 10)]
    assert [r for r in dates if r.date_id is None][0].asDict() == dict.fromkeys(DIMENSION_COLUMNS["dim_date"])
    for name, cols in DIMENSION_COLUMNS.items():
        assert tables[name].columns == cols
    assert tables["fact_view"].columns == FACT_VIEW_COLUMNS
    assert tables["fact_view"].count() == len(rows)


def test_star_report_has_no_orphans(spark, odd):
    report = {r.table_name: (r.rows, r.orphan_facts) for r in jobs.star_schema_job(spark, odd).collect()}
    facts = jobs.view_messages(spark, odd).count()
    assert report["fact_view"] == (facts, None)
    for name in DIMENSION_COLUMNS:
        assert report[name][1] == 0
        assert report[name][0] == jobs.batch_star(spark, odd)[name].count()


def test_malformed_message_fact(spark):
    from tests.test_events import records_of
    facts = star.build_star(events.curated_events(records_of(spark, [None, "{broken", "[1]"])))["fact_view"]
    for r in facts.collect():
        assert (r.view_id, r.product_id, r.device_id, r.store_id, r.user_id) == (142593372, 42, 42, 42, 42)
        assert r.date_id is None and r.time_stamp is None and r.location_id is None


def test_fact_keys_match_rules(spark, sf01):
    cur = jobs.curated(spark, sf01).select("original_id", "product_id", "device_id", "user_id_db", "store_id")
    facts = star.fact_view(star.with_star_keys(jobs.curated(spark, sf01)))
    got = facts.select("view_id", "product_id", "device_id", "user_id", "store_id").collect()
    src = cur.collect()
    assert len(got) == len(src)
    for g, s in zip(got, src):
        assert (g.product_id, g.device_id, g.user_id, g.store_id) == tuple(
            rules.surrogate_key(v) for v in (s.product_id, s.device_id, s.user_id_db, s.store_id))
        if s.original_id is not None:
            assert g.view_id == rules.positive_hash(s.original_id)


def test_non_null_keys_drop_missing_ids(spark):
    rows = [("a", 1, None, None, None, None, None), ("b", 1, "42", None, "d", None, "5")]
    got = {(r.dimension, r.key_value) for r in star.non_null_keys(curated_rows(spark, rows)).collect()}
    assert got == {("user", 42), ("device", rules.surrogate_key("d")), ("product", 5), ("store", 3)}


def test_new_keys_leave_stored_keys_out(spark, sf01):
    new_users = jobs.dim_user_new_keys_job(spark, sf01)
    stored = {r.user_id for r in jobs.warehouse(spark, sf01, "users").select("user_id").distinct().collect()}
    got = {r.user_id for r in new_users.collect()}
    assert got and not (got & stored) and 42 not in got and 142593372 not in got
    all_users = {r.user_id for r in jobs.dim_user_job(spark, sf01).collect()}
    assert got == all_users - stored
    again = star.new_dimension_rows(jobs.dim_user_job(spark, sf01),
                                    jobs.warehouse(spark, sf01, "users").select("user_id", "email_address")
                                    .unionByName(new_users), "user_id")
    assert again.count() == 0


def test_surrogate_key_job_covers_all_ids(spark, sf01):
    got = {r.id_text: r.key for r in jobs.surrogate_key_job(spark, sf01).collect()}
    landed = jobs.landed_events(spark, sf01).toPandas()
    texts = set()
    for c in ("product_id", "store_id", "user_id_db", "device_id"):
        texts |= set(landed[c].where(landed[c].notna(), None))
    assert set(got) == texts
    assert all(got[t] == rules.surrogate_key(t) for t in texts)


def test_star_is_the_same_with_ansi_off(spark, odd):
    def snapshot():
        return [sorted((tuple(r) for r in df.collect()), key=repr)
                for df in (jobs.fact_view_job(spark, odd), jobs.dim_user_job(spark, odd),
                           jobs.dim_device_job(spark, odd), jobs.dim_date_job(spark, odd))]
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "true")
        on = snapshot()
        spark.conf.set("spark.sql.ansi.enabled", "false")
        off = snapshot()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert on == off


def test_profiled_device_dimension(spark, sf01):
    plain = {r.device_id: r for r in jobs.dim_device_job(spark, sf01).collect()}
    profiled = {r.device_id: r for r in jobs.dim_device_profiled_job(spark, sf01).collect()}
    assert set(plain) == set(profiled)
    for k, r in profiled.items():
        p = plain[k]
        assert (r.raw_device_id, r.resolution, r.user_agent) == (p.raw_device_id, p.resolution, p.user_agent)
        assert (r.os is None) == (r.user_agent is None) and (r.device_type is None) == (r.user_agent is None)
        assert r.device_model is None
