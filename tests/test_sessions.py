import datetime as dt
import itertools
from collections import Counter

import pytest

from clickstar import jobs
from clickstar.operators import sessions
from tests import rules
from tests.test_star import curated_rows

GAP = dt.timedelta(minutes=30)


def brute_sessions(rows):
    """(device, time, id) rows → {(device, id, time): (session_start, session_index)}."""
    out = {}
    by_dev = {}
    for dev, t, oid in rows:
        by_dev.setdefault(dev, []).append((t, oid))
    for dev, items in by_dev.items():
        items.sort(key=lambda x: x[0])
        start, idx, prev = None, 0, None
        for t, oid in items:
            if prev is None or t - prev > GAP:
                start, idx = t, idx + 1
            out.setdefault((dev, oid, t), set()).add((start, idx))
            prev = t
    return out


def check_against_brute(df_rows, got_rows):
    want = brute_sessions(df_rows)
    got = {}
    for r in got_rows:
        got.setdefault((r.device_id, r.original_id, r.event_time), set()).add((r.session_start, r.session_index))
    assert got == want


def synthetic(spark):
    """Made-up views of three devices: sessions inside, across and far from hour borders."""
    base = dt.datetime(2026, 3, 2, 0, 0)
    minutes = {
        "long": [0, 20, 45, 70, 95, 130, 160, 185, 240, 300, 301, 302, 400],   # one session across hours
        "gaps": [5, 36, 67, 98, 129, 600, 631, 662, 663, 663],                  # 31-minute gaps, equal times
        "edge": [59, 89, 90, 120, 150, 181, 211, 1000],                         # exactly 30 minutes apart
    }
    rows = []
    for dev, ms in minutes.items():
        for i, m in enumerate(ms):
            rows.append((f"{dev}-{i}", base + dt.timedelta(minutes=m), dev))
    spark_rows = [(oid, (t - dt.datetime(2026, 3, 2, 10, 0)).total_seconds() / 60, None, None, dev, None, None)
                  for oid, t, dev in rows]
    return curated_rows(spark, spark_rows), [(dev, t, oid) for oid, t, dev in rows]


@pytest.mark.parametrize("bucket", [3600, 600, 86400])
def test_sessionize_synthetic(spark, bucket):
    df, rows = synthetic(spark)
    got = sessions.sessionize(df, bucket_seconds=bucket).collect()
    check_against_brute(rows, got)


def test_sessionize_real_tables(spark, odd):
    clean = jobs.clean(spark, odd)
    rows = [(r.device_id, r.event_time, r.original_id) for r in clean.collect()
            if r.device_id is not None and r.event_time is not None]
    check_against_brute(rows, sessions.sessionize_views(clean).collect())


def test_session_summary_and_bounce(spark, sf01):
    clean = jobs.clean(spark, sf01)
    rows = sessions.sessionize(clean).collect()
    groups = {}
    for r in rows:
        groups.setdefault((r.device_id, r.session_start), []).append(r)
    summary = {(r.device_id, r.session_start): r for r in sessions.session_summary(clean).collect()}
    assert set(summary) == set(groups)
    for k, members in groups.items():
        s = summary[k]
        assert s.views == len(members)
        assert s.session_end == max(m.event_time for m in members)
        assert s.products == len({rules.surrogate_key(m.product_id) for m in members if m.product_id is not None})
        assert s.duration_seconds == int((s.session_end - s.session_start).total_seconds() // 1)
    bounce = {r.session_date: r for r in sessions.bounce_rate(clean).collect()}
    assert sum(b.sessions for b in bounce.values()) == len(groups)


def _human_sessions(spark, tables):
    clean = jobs.clean(spark, tables)
    rows = sessions.sessionize(clean).collect()
    by = {}
    for r in rows:
        by.setdefault((r.device_id, r.session_start), []).append(r)
    return {k: v for k, v in by.items() if not any(m.user_agent and "bot" in m.user_agent.lower() for m in v)}


def test_covisits_against_brute_force(spark, sf01):
    human = _human_sessions(spark, sf01)
    pairs = Counter()
    for members in human.values():
        prods = sorted({rules.surrogate_key(m.product_id) for m in members if m.product_id is not None})
        pairs.update(itertools.combinations(prods, 2))
    want = {p: n for p, n in pairs.items() if n >= 2}
    clean = jobs.clean(spark, sf01)
    for block in (sessions.PAIR_BLOCK, 2):
        got = {(r.product_a, r.product_b): r.sessions for r in sessions.product_covisits(clean, block=block).collect()}
        assert got == want


def test_transitions_against_brute_force(spark, sf01):
    human = _human_sessions(spark, sf01)
    want = Counter()
    for members in human.values():
        rows = sorted((m for m in members if m.product_id is not None),
                      key=lambda m: (m.event_time, (m.original_id is not None, m.original_id or ""),
                                     (m.current_url is not None, (m.current_url or "").encode())))
        keys = [rules.surrogate_key(m.product_id) for m in rows]
        want.update((a, b) for a, b in zip(keys, keys[1:]) if a != b)
    clean = jobs.clean(spark, sf01)
    for bucket in (3600, 300):
        got = {(r.from_product, r.to_product): r.transitions
               for r in sessions.next_product_transitions(clean, bucket_seconds=bucket).collect()}
        assert got == dict(want)
