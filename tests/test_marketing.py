"""Histories, campaigns, carts and guests against plain loops over each device's events."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from clickstar.operators import history, marketing
from tests.rules import surrogate_key

START = datetime(2026, 3, 3, 10)
FIELDS = ["device_id", "original_id", "event_time", "record_time", "collection", "product_id", "email_address", "utm_source",
          "utm_medium", "user_id_db", "resolution", "user_agent"]
SCHEMA = ", ".join(f"{f} {'timestamp' if f.endswith('_time') else 'string'}" for f in FIELDS)


@pytest.fixture(scope="module")
def events():
    """Events made up for the test, with many equal times, gaps of hours, NULLs and impossible times."""
    rng = random.Random(6)
    rows = []
    for i in range(1500):
        at = START + timedelta(minutes=5 * rng.randint(0, 400))
        at = rng.choice([at] * 20 + [None, datetime(1970, 1, 21), at + timedelta(days=2)])
        record = START + timedelta(minutes=5 * 401) if at is None or at.year == 1970 or at < START + timedelta(days=1.5) else START
        rows.append(dict(zip(FIELDS, [
            rng.choice(["d1", "d2", "d3", "42", None, " "]), f"e{i}", at, record,
            rng.choice(["checkout_view", "cart_add", "cart_add", "home_view", None]), rng.choice(["1", "1.0", "SKU", None]),
            rng.choice([None, None, " ", " A@x ", "b@x"]), rng.choice([None, None, None, " ", "News ", "ads", "é"]),
            rng.choice([None, "Mail", " cpc"]), rng.choice([None, None, None, "", "7", "07", "9"]),
            rng.choice([None, None, "1x1", "2x2", ""]), rng.choice([None, None, None, "A", "b"])])))
    return rows


@pytest.fixture(scope="module")
def views(spark, events):
    return spark.createDataFrame([tuple(e[f] for f in FIELDS) for e in events], SCHEMA)


def plausible(events):
    out = defaultdict(list)
    for e in events:
        t = e["event_time"]
        if t and e["device_id"] is not None and t.year >= 2000 and t <= e["record_time"] + timedelta(minutes=5):
            out[e["device_id"]].append(e)
    return out


def tidy(text):
    return None if text is None else text.strip().lower()


def rank(value):
    return (value is not None, (value or "").encode())


@pytest.mark.parametrize("bucket", [600, 3600, 10 ** 7])
def test_device_history(views, events, bucket):
    seen = defaultdict(lambda: defaultdict(list))
    for e in events:
        if e["event_time"] and (e["device_id"] or "").strip():
            seen[surrogate_key(e["device_id"])][e["event_time"]].append(e)
    expected = set()
    for device, times in seen.items():
        state, periods = (None, None), []
        for t in sorted(times):
            new = tuple(min((e[c] for e in times[t] if e[c] is not None), key=str.encode, default=old)
                        for c, old in zip(("resolution", "user_agent"), state))
            if new != state:
                periods.append((*new, t))
            state = new
        for p, after in zip(periods, [*periods[1:], None]):
            expected.add((device, *p, after and after[2], after is None))
    rows = [tuple(r) for r in history.device_history(views, bucket).collect()]
    assert len(rows) == len(set(rows)) > 100 and set(rows) == expected


@pytest.mark.parametrize("bucket", [600, 3600])
def test_campaign_attribution(views, events, bucket):
    checkouts, devices = Counter(), defaultdict(set)
    for device, own in plausible(events).items():
        for e in own:
            if e["collection"] == "checkout_view":
                brought = [(o["event_time"], tidy(o["utm_source"]), tidy(o["utm_medium"])) for o in own
                           if o["event_time"] <= e["event_time"] and tidy(o["utm_source"])]
                last = max((b[0] for b in brought), default=None)
                pair = min((b[1:] for b in brought if b[0] == last), key=lambda b: (rank(b[0]), rank(b[1])), default=(None, None))
                checkouts[e["event_time"].date(), *pair] += 1
                devices[e["event_time"].date(), *pair].add(device)
    got = marketing.campaign_attribution(views, bucket).collect()
    assert {tuple(r) for r in got} == {(*k, n, len(devices[k])) for k, n in checkouts.items()} and len(got) == len(checkouts)


def test_abandoned_carts(views, events):
    # One device never checks out, one only at its last event.
    events = [e for e in events if (e["device_id"], e["collection"]) != ("d1", "checkout_view")]
    expected = {}
    for device, own in plausible(events).items():
        done = max((e["event_time"] for e in own if e["collection"] == "checkout_view"), default=datetime.min)
        emails = [(e["event_time"], tidy(e["email_address"])) for e in own if tidy(e["email_address"])]
        last = max((t for t, _ in emails), default=None)
        email = min((m for t, m in emails if t == last), default=None)
        for e in own:
            if e["collection"] == "cart_add" and e["product_id"] is not None and e["event_time"] > done:
                n, t, _ = expected.get((device, surrogate_key(e["product_id"])), (0, datetime.min, None))
                expected[device, surrogate_key(e["product_id"])] = (n + 1, max(t, e["event_time"]), email)
    kept = views.filter(~((F.col("device_id") == "d1") & (F.col("collection") == "checkout_view")) | F.col("device_id").isNull()
                        | F.col("collection").isNull())
    got = marketing.abandoned_carts(kept).collect()
    assert expected and {(r[0], r[1]): tuple(r[2:]) for r in got} == expected and len(got) == len(expected)


def test_guest_view_stitching(views, events):
    expected = Counter()
    for device, own in plausible(events).items():
        users = [(e["event_time"], surrogate_key(e["user_id_db"])) for e in own if (e["user_id_db"] or "").strip()]
        for e in own:
            t, user, source = e["event_time"], None, "guest"
            before, after = [u for u in users if u[0] <= t], [u for u in users if u[0] > t]
            if (e["user_id_db"] or "").strip():
                user, source = surrogate_key(e["user_id_db"]), "own"
            elif before:
                user, source = min(u for at, u in before if at == max(before)[0]), "earlier"
            elif after:
                user, source = min(after)[1], "later"
            expected[device, e["original_id"], t, user, source] += 1
    assert Counter(tuple(r) for r in marketing.guest_view_stitching(views).collect()) == expected
