"""Locations against Python's own address parser, and erased users against plain loops."""

import ipaddress
import os
import random
from collections import Counter

from pyspark.sql import functions as F

from clickstar import jobs, session
from clickstar.functions.addresses import address_bits
from clickstar.plans.erasure import erase_users
from tests.rules import blank, surrogate_key


def parsed(text, kind):
    try:
        return kind(text)
    except ValueError:
        return None


def test_address_bits(spark, ansi):
    texts = ["1.2.3.4", "01.2.3.4", "256.1.1.1", "1.2.3", "1.2.3.4.5", " 1.2.3.4", "1.2.3.4\n", "", "::", "::1", "1::", "1:2:3:4:5:6:7:8",
             "1:2:3:4:5:6:7::", "1:2:3:4:5:6:7:8::", "::2:3:4:5:6:7:8", "1::2::3", ":::", "1:::2", "12345::", "g::", "2001:DB8::00ff", ":1",
             "1:", "::ffff:1.2.3.4", "1:2:3:4:5:6:7:1.2.3.4", "1:2:3:4:5:6:1.2.3.4", "::1.2.3.400", "::1\n", None]
    rows = spark.createDataFrame([(t,) for t in texts], "ip string").select("ip", address_bits(F.col("ip")).alias("bits")).collect()
    for text, bits in rows:
        ip = None if text is None else parsed(text, ipaddress.ip_address)
        assert bits == (ip and f"{ip.version}:{int(ip):0{ip.max_prefixlen}b}"), text


def test_locations(spark, odd):
    networks = []
    for n in spark.read.parquet(os.path.join(odd, "ip_networks.parquet")).collect():
        net = n["network"] and "/" in n["network"] and parsed(n["network"], lambda t: ipaddress.ip_network(t, strict=False))
        if net and not blank(n["location_code"]):
            networks.append((net, n["network_id"], surrogate_key(n["location_code"]), (n["country"], n["region"], n["city"])))
    places = {key: place for _, _, key, place in sorted(networks, key=lambda n: n[1])}
    known = {None: None}
    facts, expected = jobs.warehouse(spark, odd, "views"), Counter()
    for r in facts.collect():
        ip = r["ip_address"]
        if ip not in known:
            value = parsed(ip, ipaddress.ip_address)
            known[ip] = max(((n[0].prefixlen, n[1], n[2]) for n in networks if value and value in n[0]), default=(None,))[-1]
        row = r.asDict() | {"location_id": known[ip]}
        expected[(*row.values(), *places.get(known[ip], (None,) * 3))] += 1
    got = jobs.location_backfill_job(spark, odd)
    assert got.columns == [*facts.columns, "country", "region", "city"]
    assert Counter(tuple(r) for r in got.collect()) == expected and len(set(known.values())) > 5


def test_erasure(spark):
    rng = random.Random(3)
    facts = [(rng.randint(1, 12), rng.randint(1, 40), i // 2) for i in range(60)]
    users = [(rng.randint(1, 14), "x@y") for _ in range(30)]
    devices = [(rng.randint(1, 44), "1x1") for _ in range(90)]
    landed = [(rng.choice([None, "", " 3", "3.0", "03", "5", "7", "a"]), str(i // 2)) for i in range(40)]
    asked, folder = {3, 5, 9, 99}, session.new_work_dir(spark, "erasure_test")
    make = spark.createDataFrame
    tables = [make(facts, "user_id int, device_id int, n int"), make(users, "user_id int, email_address string"),
              make(devices, "device_id int, resolution string"), make(landed, "user_id_db string, id string")]
    requests = make([(u,) for u in [*asked, 3, None]], "user_id int")
    receipts = {r["user_id"]: tuple(r)[1:] for r in erase_users(requests, *tables, folder).collect()}
    gone = {d for u, d, _ in facts if u in asked} - {d for u, d, _ in facts if u not in asked}
    assert gone
    left = {"views": [f for f in facts if f[0] not in asked], "users": [u for u in users if u[0] not in asked],
            "devices": [d for d in devices if d[0] not in gone], "landed_events": [e for e in landed if surrogate_key(e[0]) not in asked]}
    for name, rows in left.items():
        assert Counter(map(tuple, spark.read.parquet(f"{folder}/{name}").collect())) == Counter(rows)
    assert receipts == {u: (sum(f[0] == u for f in facts), sum(x[0] == u for x in users),
                            sum(d[0] in gone & {f[1] for f in facts if f[0] == u} for d in devices),
                            sum(surrogate_key(e[0]) == u for e in landed)) for u in asked}
