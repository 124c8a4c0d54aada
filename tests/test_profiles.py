"""Customer profiles against plain loops over stored facts and clean views."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta

from clickstar import jobs
from clickstar.operators import star, warehouse

MISSING = (42, 142593372)


def favourite(keys):
    counts = Counter(k for k in keys if k not in MISSING)
    return min(counts, key=lambda k: (-counts[k], k), default=None)


def test_customer_profiles(spark, odd):
    views, users = jobs.clean(spark, odd), jobs.warehouse(spark, odd, "users")
    facts = list({tuple(r): r for r in jobs.warehouse(spark, odd, "views").collect()}.values())
    facts += star.build_star(views)["fact_view"].collect()
    emails = {r["user_id"]: r["email_address"] and r["email_address"].strip().lower() for r in warehouse.user_dim_compaction(users).collect()}
    emails |= {r["user_id"]: r["email_address"] for r in warehouse.dim_user_history(views).filter("is_current").collect()}
    own = defaultdict(list)
    for r in facts:
        if r["user_id"] not in MISSING and (r["date_id"] or 0) >= 20000101:
            own[r["user_id"]].append(r)
    expected = {}
    for user, rows in own.items():
        times = [datetime(1970, 1, 1) + timedelta(milliseconds=r["time_stamp"]) for r in rows if r["time_stamp"] is not None]
        expected[user] = (min(times, default=None), max(times, default=None), len(rows), len({r["device_id"] for r in rows} - set(MISSING)),
                          favourite(r["product_id"] for r in rows), favourite(r["store_id"] for r in rows), emails.get(user))
    got = jobs.customer_profiles_job(spark, odd).collect()
    assert len(got) == len(expected) > 10 and {r["user_id"]: tuple(r)[1:] for r in got} == expected
