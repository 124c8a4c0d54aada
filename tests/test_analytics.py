import datetime as dt
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from clickstar import jobs
from clickstar.operators import graph, traffic, warehouse
from tests import rules


@pytest.fixture(scope="module")
def views(spark, sf01):
    return jobs.clean(spark, sf01).toPandas()


def timed_rows(views):
    v = views[views["event_time"].notna()].copy()
    v["event_date"] = v["event_time"].dt.date
    return v


def key(x):
    return None if x is None or (isinstance(x, float) and np.isnan(x)) else rules.surrogate_key(x)


def nn(x):
    return x is not None and not (isinstance(x, float) and np.isnan(x))


def test_daily_product_views(spark, sf01, views):
    v = timed_rows(views)
    v = v[v["product_id"].map(nn)]
    want = defaultdict(lambda: [0, set()])
    for r in v.itertuples():
        w = want[(r.event_date, key(r.product_id))]
        w[0] += 1
        if nn(r.device_id):
            w[1].add(r.device_id)
    got = {(r.event_date, r.product_id): (r.views, r.devices) for r in jobs.daily_product_views_job(spark, sf01).collect()}
    assert got == {k: (a, len(b)) for k, (a, b) in want.items()}


def test_daily_active_users_and_store_views(spark, sf01, views):
    v = timed_rows(views)
    dau = {r.event_date: r for r in jobs.daily_active_users_job(spark, sf01).collect()}
    for day, g in v.groupby("event_date"):
        users = {key(u) for u in g["user_id_db"] if not rules.blank(u if nn(u) else None)}
        assert (dau[day].users, dau[day].devices, dau[day].ips, dau[day].views) == (
            len(users), g["device_id"].dropna().nunique(), g["ip"].dropna().nunique(), len(g))
    stores = {(r.event_date, r.store_id): r for r in jobs.daily_store_views_job(spark, sf01).collect()}
    s = v[v["store_id"].map(nn)].copy()
    s["k"] = s["store_id"].map(key)
    assert len(stores) == s.groupby(["event_date", "k"]).ngroups
    approx = {r.event_date: r for r in jobs.approx_daily_users_job(spark, sf01).collect()}
    for day, r in dau.items():
        assert abs(approx[day].users_estimate - r.users) <= 0.05 * r.users
        assert abs(approx[day].devices_estimate - r.devices) <= 0.05 * r.devices
        assert approx[day].views == r.views


def test_top_products_keep_ties(spark):
    rows = [(dt.date(2026, 3, 2), p, n) for p, n in [(1, 9), (2, 9), (3, 7), (4, 5), (5, 5), (6, 1)]]
    counts = spark.createDataFrame(rows, "event_date date, product_id int, views bigint")
    got = {(r.product_id, r.rank) for r in traffic.top_with_ties(counts, "views", 4).collect()}
    assert got == {(1, 1), (2, 1), (3, 3), (4, 4), (5, 4)}


def test_top_ips_and_products_per_day(spark, sf01, views):
    ips = views[views["ip"].map(nn)].groupby("ip").size()
    got = {r.ip: (r.views, r.rank) for r in jobs.top_ips_job(spark, sf01).collect()}
    want = {ip: (int(n), int((ips > n).sum()) + 1) for ip, n in ips.items() if (ips > n).sum() + 1 <= 20}
    assert got == want
    top = jobs.top_products_per_day_job(spark, sf01).toPandas()
    daily = jobs.daily_product_views_job(spark, sf01).toPandas()
    for day, g in daily.groupby("event_date"):
        ranks = {p: int((g["views"] > n).sum()) + 1 for p, n in zip(g["product_id"], g["views"])}
        want_day = {p for p, r in ranks.items() if r <= 10}
        assert set(top[top["event_date"] == day]["product_id"]) == want_day


def test_views_cube_totals(spark, sf01, views):
    cube = jobs.views_cube_job(spark, sf01).toPandas()
    v = timed_rows(views)
    assert cube[cube["grouping_id"] == 7]["views"].tolist() == [len(v)]
    for gid in range(8):
        assert cube[cube["grouping_id"] == gid]["views"].sum() == len(v)
    by_day = cube[cube["grouping_id"] == 3].set_index("event_date")["views"].to_dict()
    assert by_day == v.groupby("event_date").size().to_dict()


def test_referrer_utm_and_engagement(spark, sf01, views):
    hosts = jobs.referrer_breakdown_job(spark, sf01).toPandas()
    assert hosts["views"].sum() == len(views)
    assert "(direct)" in set(hosts["host"])
    utm = jobs.utm_campaign_views_job(spark, sf01).toPandas()
    assert utm["views"].sum() == len(views)
    assert all(s is None or s == s.strip().lower() for s in utm["utm_source"])
    eng = {r.product_id: r for r in jobs.recommendation_engagement_job(spark, sf01).collect()}
    v = views[views["product_id"].map(nn)]
    for p, g in v.groupby(v["product_id"].map(key)):
        shown = sum(1 for s in g["show_recommendation"] if nn(s) and s.strip().lower() == "true")
        clicks = int((g["collection"] == "recommendation_click").sum())
        assert (eng[p].shown, eng[p].clicks) == (shown, clicks)


def test_funnel_and_bots(spark, sf01, views):
    v = timed_rows(views)
    v = v[v["device_id"].map(nn)]
    funnel = {r.event_date: r for r in jobs.collection_funnel_job(spark, sf01).collect()}
    for day, g in v.groupby("event_date"):
        f = funnel[day]
        assert f.all_devices == g["device_id"].nunique()
        assert f.cart_devices == g[g["collection"] == "cart_add"]["device_id"].nunique()
        assert f.checkout_devices == g[g["collection"] == "checkout_view"]["device_id"].nunique()
    bots = {r.event_date: r for r in jobs.bot_traffic_job(spark, sf01).collect()}
    t = timed_rows(views)
    for day, g in t.groupby("event_date"):
        is_bot = g["user_agent"].map(lambda u: nn(u) and "bot" in u.lower())
        assert (bots[day].views, bots[day].bot_views) == (len(g), int(is_bot.sum()))


def test_moving_average_and_retention(spark, sf01):
    daily = jobs.daily_store_views_job(spark, sf01).toPandas()
    got = {(r.store_id, r.event_date): r.avg_7d for r in jobs.store_moving_average_job(spark, sf01).collect()}
    for (store, day), avg in got.items():
        g = daily[(daily["store_id"] == store) & (daily["event_date"] <= day)
                  & (daily["event_date"] > day - dt.timedelta(days=7))]
        assert abs(avg - g["views"].sum() / 7) < 1e-9
    cohorts = jobs.user_retention_cohorts_job(spark, sf01).toPandas()
    assert (cohorts["week_offset"] >= 0).all()
    zero = cohorts[cohorts["week_offset"] == 0]
    assert (zero["active_users"] == zero["cohort_size"]).all()


def test_sketch_bounds(spark, sf01, views):
    v = views[views["product_id"].map(nn)]
    keys = v["product_id"].map(key)
    n = len(v)
    counts = keys.value_counts()
    got = {r.product_id: r.views_estimate for r in jobs.approx_top_products_job(spark, sf01).collect()}
    assert len(got) <= 50
    for p, c in counts.items():
        if c > n / 50:
            assert p in got
    for p, est in got.items():
        assert abs(est - counts[p]) <= n / 1000 and counts[p] >= n / 100
    reach = {r.product_id: r.devices_estimate for r in jobs.approx_product_reach_job(spark, sf01).collect()}
    vd = v[v["device_id"].map(nn)]
    for p, g in vd.groupby(vd["product_id"].map(key)):
        exact = g["device_id"].nunique()
        assert abs(reach[p] - exact) <= 0.05 * exact
    q = jobs.ingest_delay_quantiles_job(spark, sf01).toPandas()
    assert q["rows"].sum() == views["event_time"].notna().sum()


def test_identity_clusters_against_union_find(spark, sf01, views):
    v = views[views["device_id"].map(nn) & views["user_id_db"].map(lambda u: not rules.blank(u if nn(u) else None))]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for d, u in zip(v["device_id"], v["user_id_db"]):
        a, b = find("d:" + d), find(f"u:{key(u)}")
        if a != b:
            parent[max(a, b, key=lambda s: s.encode())] = min(a, b, key=lambda s: s.encode())
    comps = defaultdict(list)
    for node in parent:
        comps[find(node)].append(node)
    want = {}
    for members in comps.values():
        label = min(members, key=lambda s: s.encode())
        for m in members:
            want[m] = (label, len(members))
    got = {r.node: (r.cluster_id, r.cluster_size) for r in jobs.identity_clusters_job(spark, sf01).collect()}
    assert got == want


def test_page_rank_against_numpy(spark):
    edges = [("a", "b", 1.0), ("a", "c", 2.0), ("b", "c", 1.0), ("c", "a", 1.0), ("c", "c", 1.0), ("d", "c", 1.0),
             ("c", "e", 1.0)]
    df = spark.createDataFrame(edges, "src string, dst string, weight double")
    got = {r.page: r.rank for r in graph.page_rank(df).collect()}
    nodes = sorted({e[0] for e in edges} | {e[1] for e in edges})
    idx = {n: i for i, n in enumerate(nodes)}
    m = np.zeros((len(nodes), len(nodes)))
    for s, d, w in edges:
        m[idx[s], idx[d]] += w
    out = m.sum(axis=1)
    r = np.full(len(nodes), 1 / len(nodes))
    for _ in range(500):
        dangling = r[out == 0].sum()
        flow = (r[out > 0, None] * (m[out > 0] / out[out > 0, None])).sum(axis=0)
        r = 0.15 / len(nodes) + 0.85 * (flow + dangling / len(nodes))
    for n in nodes:
        assert abs(got[n] - r[idx[n]]) < 1e-10
    assert abs(sum(got.values()) - 1) < 1e-12


def test_navigation_pagerank_sums_to_one(spark, odd):
    ranks = jobs.navigation_pagerank_job(spark, odd).toPandas()
    assert abs(ranks["rank"].sum() - 1) < 1e-9
    assert ranks["page"].str.startswith("http").all() and not ranks["page"].str.contains(r"\?").any()


def test_warehouse_compaction(spark, sf01):
    users = jobs.warehouse(spark, sf01, "users").toPandas()
    got = {r.user_id: (r.email_address, r.stored_rows) for r in jobs.user_dim_compaction_job(spark, sf01).collect()}
    for uid, g in users.groupby("user_id"):
        emails = Counter(e for e in g["email_address"] if nn(e))
        best = min(emails.items(), key=lambda kv: (-kv[1], kv[0].encode()))[0] if emails else None
        assert got[uid] == (best, len(g))
    views = jobs.warehouse(spark, sf01, "views")
    assert jobs.star_join_views_job(spark, sf01).count() == views.count()
    assert jobs.fact_replay_dedup_job(spark, sf01).count() == views.distinct().count()
    orphans = jobs.fact_orphans_job(spark, sf01).toPandas()
    stored = set(users["user_id"])
    vp = views.toPandas()
    want = vp[~vp["user_id"].isin(stored)].groupby("user_id").size().to_dict()
    assert orphans[orphans["dimension"] == "user"].set_index("key_value")["fact_rows"].to_dict() == want
    devices = jobs.device_dim_compaction_job(spark, sf01)
    assert devices.count() == jobs.warehouse(spark, sf01, "devices").select("device_id").distinct().count()


def test_user_history_periods(spark):
    from tests.test_star import curated_rows
    rows = [("a", 0, "5", "A@x ", "d", None, None), ("b", 10, "5", "a@x", "d", None, None),
            ("c", 20, "5", "b@x", "d", None, None), ("d", 30, "5", "a@x", "d", None, None),
            ("e", 40, "  ", "z@x", "d", None, None), ("f", 50, "6", None, "d", None, None)]
    got = warehouse.dim_user_history(curated_rows(spark, rows)).orderBy("valid_from").collect()
    assert [(r.user_id, r.email_address, r.is_current) for r in got] == [
        (5, "a@x", False), (5, "b@x", False), (5, "a@x", True)]
    assert got[0].valid_to == got[1].valid_from and got[2].valid_to is None


def test_user_history_against_brute_force(spark, sf01, views):
    v = views[views["event_time"].notna() & views["email_address"].map(nn)
              & views["user_id_db"].map(lambda u: not rules.blank(u if nn(u) else None))].copy()
    v["uid"] = v["user_id_db"].map(key)
    v["email"] = v["email_address"].map(lambda e: e.strip(" \t\n\r\f\x0b").lower())
    want = set()
    for uid, g in v.groupby("uid"):
        g = g.sort_values(["event_time", "email"], key=lambda c: c.map(lambda x: x.encode()) if c.name == "email" else c)
        prev, starts = None, []
        for t, e in zip(g["event_time"], g["email"]):
            if e != prev:
                starts.append((t, e))
            prev = e
        for i, (t, e) in enumerate(starts):
            nxt = starts[i + 1][0] if i + 1 < len(starts) else None
            want.add((uid, e, t, nxt, nxt is None))
    clean = jobs.clean(spark, sf01)
    for bucket in (warehouse.HISTORY_BUCKET_SECONDS, 3600):
        got = {(r.user_id, r.email_address, pd.Timestamp(r.valid_from),
                None if r.valid_to is None else pd.Timestamp(r.valid_to), r.is_current)
               for r in warehouse.dim_user_history(clean, bucket_seconds=bucket).collect()}
        assert got == want


def test_store_conversion_and_device_types(spark, sf01, views):
    v = timed_rows(views)
    v = v[v["device_id"].map(nn) & v["store_id"].map(nn)].copy()
    v["store"] = v["store_id"].map(key)
    got = {(r.event_date, r.store_id): r for r in jobs.store_conversion_job(spark, sf01).collect()}
    assert len(got) == v.groupby(["event_date", "store"]).ngroups
    for (day, store), g in v.groupby(["event_date", "store"]):
        detail = g[g["collection"] == "product_detail_view"]["device_id"].nunique()
        checkout = g[g["collection"] == "checkout_view"]["device_id"].nunique()
        r = got[(day, store)]
        assert (r.detail_devices, r.checkout_devices) == (detail, checkout)
        assert r.conversion == (checkout / detail if detail else None)
    types = jobs.device_type_daily_views_job(spark, sf01).toPandas()
    assert types["views"].sum() == len(timed_rows(views))
    assert set(types["device_type"].dropna()) <= {"bot", "tablet", "mobile", "desktop"}


def test_browser_os_daily_views(spark, sf01, views):
    got = jobs.browser_os_daily_views_job(spark, sf01).toPandas()
    by_browser = jobs.browser_daily_views_job(spark, sf01).toPandas()
    assert got["views"].sum() == by_browser["views"].sum() == len(timed_rows(views))
    merged = got.groupby(["event_date", got["browser_family"].fillna("")])["views"].sum()
    base = by_browser.set_index(["event_date", by_browser["browser_family"].fillna("")])["views"]
    assert merged.sort_index().tolist() == base.sort_index().tolist()


def test_recommendations_are_unseen_products(spark, sf01, views):
    recs = jobs.product_recommendations_job(spark, sf01).toPandas()
    v = views[views["device_id"].map(nn) & views["product_id"].map(nn)]
    seen = set(zip(v["device_id"], v["product_id"].map(key)))
    assert not any((d, p) in seen for d, p in zip(recs["device_id"], recs["product_id"]))
    assert recs.groupby("device_id")["rank"].max().max() <= 10
    assert set(recs["device_id"]) <= set(v["device_id"])


def test_connected_components_on_a_long_chain(spark):
    chain = [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(200)] + [("x", "y")]
    edges = spark.createDataFrame(chain, "src string, dst string")
    labels = {r.node: r.label for r in graph.connected_components(edges).collect()}
    assert labels["x"] == labels["y"] == "x"
    assert all(labels[f"n{i:03d}"] == "n000" for i in range(201))


def test_page_rank_random_graph_against_numpy(spark):
    rng = np.random.default_rng(7)
    n = 60
    edges = [(f"p{a}", f"p{b}", float(rng.integers(1, 4))) for a, b in rng.integers(0, n, size=(300, 2))
             if a % 7 != 3]
    df = spark.createDataFrame(edges, "src string, dst string, weight double")
    got = {r.page: r.rank for r in graph.page_rank(df).collect()}
    nodes = sorted({e[0] for e in edges} | {e[1] for e in edges})
    idx = {p: i for i, p in enumerate(nodes)}
    m = np.zeros((len(nodes), len(nodes)))
    for s_, d_, w in edges:
        m[idx[s_], idx[d_]] += w
    out = m.sum(axis=1)
    r = np.full(len(nodes), 1 / len(nodes))
    for _ in range(1000):
        flow = (r[out > 0, None] * (m[out > 0] / out[out > 0, None])).sum(axis=0)
        r = 0.15 / len(nodes) + 0.85 * (flow + r[out == 0].sum() / len(nodes))
    assert max(abs(got[p] - r[idx[p]]) for p in nodes) < 1e-10


def test_page_rank_reads_its_edges_once(spark):
    seen = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def weight(_):
        seen.add(1)
        return 1.0
    edges = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "d")], "src string, dst string").withColumn("weight", weight("src"))
    assert graph.page_rank(edges).count() == 4
    assert seen.value == 3
