"""Writes the DuckDB statements in this folder that need Spark's hash or the clean-views rules.

Spark's ``hash`` (Murmur3 x86_32, seed 42, tail bytes as sign-extended words) and
the clean-views rules are spelled out once here as SQL text builders and
expanded into each statement; run ``python generate.py`` after changing them.
"""

import os

M = "4294967296::UBIGINT"
MASK = "4294967295::UBIGINT"


def let(name, value, body):
    """Bind ``value`` to ``name`` inside ``body`` (a one-element list transform)."""
    return f"(list_transform([{value}], lambda {name}: {body}))[1]"


def rotl(a, r):
    return f"((({a} << {r}) | ({a} >> {32 - r})) & {MASK})"


def spark_hash(text):
    """DuckDB expression of Spark's hash() of a VARCHAR expression (NULL gives 42)."""
    mix = let("a", f"(k * 3432918353::UBIGINT) % {M}",
              let("k1", f"({rotl('a', 15)} * 461845907::UBIGINT) % {M}",
                  let("x", "xor(h, k1)", f"({rotl('x', 13)} * 5::UBIGINT + 3864292196::UBIGINT) % {M}")))
    words = ("list_concat(list_transform(range(len(bs) // 4), lambda j: "
             "bs[4 * j + 1]::UBIGINT | (bs[4 * j + 2]::UBIGINT << 8) | (bs[4 * j + 3]::UBIGINT << 16) "
             "| (bs[4 * j + 4]::UBIGINT << 24)), "
             "list_transform(range((len(bs) // 4) * 4, len(bs)), lambda i: "
             "(CASE WHEN bs[i + 1] >= 128 THEN bs[i + 1] + 4294967040 ELSE bs[i + 1] END)::UBIGINT))")
    folded = f"list_reduce(list_prepend(42::UBIGINT, {words}), lambda h, k: {mix})"
    fmix = let("f1", f"xor({folded}, len(bs)::UBIGINT)",
               let("f2", "xor(f1, f1 >> 16)",
                   let("f3", f"(f2 * 2246822507::UBIGINT) % {M}",
                       let("f4", "xor(f3, f3 >> 13)",
                           let("f5", f"(f4 * 3266489909::UBIGINT) % {M}",
                               let("f6", "xor(f5, f5 >> 16)",
                                   "CASE WHEN f6 >= 2147483648 THEN f6::BIGINT - 4294967296 ELSE f6::BIGINT END"))))))
    body = let("hx", f"hex(encode({text}))",
               let("bs", "list_transform(range(length(hx) // 2), lambda p: ('0x' || substr(hx, 2 * p + 1, 2))::INTEGER)",
                   fmix))
    return f"(CASE WHEN ({text}) IS NULL THEN 42 ELSE {body} END)"


def positive_hash(text):
    return let("ph", spark_hash(text), "CASE WHEN ph = -2147483648 THEN ph ELSE abs(ph) END")


INT_RE = r"^[ \t\n\r\f\x0B]*([+-]?)(?:([0-9]+)(?:\.[0-9]*)?|\.[0-9]*)[ \t\n\r\f\x0B]*$"


def surrogate_key(text):
    parsed = (f"CASE WHEN regexp_matches({text}, '{INT_RE}') THEN TRY_CAST(regexp_extract({text}, '{INT_RE}', 1) "
              f"|| '0' || regexp_extract({text}, '{INT_RE}', 2) AS INTEGER) END")
    return f"CAST(coalesce({parsed}, {positive_hash(text)}) AS INTEGER)"


EVENT_TIME = ("CASE WHEN NOT isnan(time_stamp) AND time_stamp / 1000 * 1000000 BETWEEN -62135596800000000 "
              "AND 253402300799999999 THEN CAST(trunc(time_stamp / 1000 * 1000000) AS BIGINT) END")


def time_text(us):
    frac = f"((({us}) % 1000000) + 1000000) % 1000000"
    return (f"strftime(make_timestamp({us}), '%Y-%m-%d %H:%M:%S') || CASE WHEN {frac} = 0 THEN '' "
            f"ELSE '.' || rtrim(lpad(CAST({frac} AS VARCHAR), 6, '0'), '0') END")


def view_id(oid, ip, us):
    return f"CAST({positive_hash(f'coalesce({oid}, concat_ws({chr(39)}-{chr(39)}, {ip}, {time_text(us)}))')} AS INTEGER)"


HEADER = ("-- Spark's hash() is Murmur3 x86_32 with seed 42 over the UTF-8 bytes, mixing each tail byte\n"
          "-- as its own sign-extended word; it is written out below with list lambdas.\n")
out = os.path.dirname(os.path.abspath(__file__)) + os.sep
open(out + "surrogate_key.sql", "w").write(
    "-- Key of every distinct id text: the integer it spells, else the absolute value of its hash.\n" + HEADER +
    "SELECT id_text, " + surrogate_key("id_text") + " AS key\n"
    "FROM (SELECT DISTINCT unnest([product_id, store_id, user_id_db, device_id]) AS id_text FROM landed_events)\n")
open(out + "view_id.sql", "w").write(
    "-- 31-bit view id of every landed event: hash of its id, else of ip and event-time text.\n" + HEADER +
    "WITH t AS (SELECT id, _id, ip, " + EVENT_TIME + " AS us FROM landed_events)\n"
    "SELECT id, " + view_id("_id", "ip", "us") + " AS view_id FROM t\n")
open(out + "landed_events_star_load.sql", "w").write(
    "-- View facts of landed events: surrogate keys, date key, view id and second-floored time.\n" + HEADER +
    "WITH t AS (SELECT *, " + EVENT_TIME + " AS us FROM landed_events)\n"
    "SELECT " + view_id("_id", "ip", "us") + " AS view_id,\n"
    "       " + surrogate_key("product_id") + " AS product_id,\n"
    "       " + surrogate_key("device_id") + " AS device_id,\n"
    "       CAST(year(make_timestamp(us)) * 10000 + month(make_timestamp(us)) * 100 + day(make_timestamp(us)) AS INTEGER) AS date_id,\n"
    "       " + surrogate_key("store_id") + " AS store_id,\n"
    "       " + surrogate_key("user_id_db") + " AS user_id,\n"
    "       CAST(NULL AS INTEGER) AS location_id, ip AS ip_address, api_version, referrer_url,\n"
    "       CAST(floor(us / 1000000) AS BIGINT) * 1000 AS time_stamp\n"
    "FROM t\n")


STRING_FIELDS = ["_id", "ip", "user_agent", "resolution", "user_id_db", "device_id", "api_version", "store_id",
                 "local_time", "show_recommendation", "current_url", "referrer_url", "email_address", "utm_source",
                 "utm_medium", "collection", "product_id"]


def field(name):
    return f"json_extract_string(j, '$.{name}')"


CLEAN = """clean AS (
    -- Curated events of the distinct records whose payload is one strict JSON object, keeping the
    -- earliest copy (record time, partition, offset) of every event id; events without an id all stay.
    WITH recs AS (
        SELECT DISTINCT topic, "partition", "offset", "timestamp", value FROM view_messages WHERE value IS NOT NULL
    ), txt AS (
        SELECT *, try(decode(value)) AS t FROM recs
    ), objs AS (
        SELECT *, CAST(t AS JSON) AS j FROM txt
        WHERE t IS NOT NULL AND json_valid(t) AND json_type(t) = 'OBJECT'
          AND NOT regexp_matches(regexp_replace(t, '"(?:[^"\\\\]|\\\\.)*"', '', 'g'), '(NaN|Infinity)')
    ), fields AS (
        SELECT "partition", "offset", "timestamp" AT TIME ZONE 'UTC' AS record_time,
               CASE WHEN json_type(j, '$.time_stamp') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
                    THEN CAST(json_extract(j, '$.time_stamp') AS DOUBLE) END AS time_stamp,
               """ + ",\n               ".join(f"{field(n)} AS {'original_id' if n == '_id' else n}" for n in STRING_FIELDS) + """
        FROM objs
    ), ranked AS (
        SELECT *, CASE WHEN NOT isnan(time_stamp) AND time_stamp / 1000 * 1000000
                            BETWEEN -62135596800000000 AND 253402300799999999
                       THEN make_timestamp(CAST(trunc(time_stamp / 1000 * 1000000) AS BIGINT)) END AS event_time,
               row_number() OVER (PARTITION BY original_id, CASE WHEN original_id IS NULL THEN "partition" END,
                                               CASE WHEN original_id IS NULL THEN "offset" END
                                  ORDER BY record_time, "partition", "offset") AS rn
        FROM fields
    )
    SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1
)"""

SIGNED_IN = "(user_id_db IS NOT NULL AND NOT regexp_matches(user_id_db, '^[ \\t\\n\\r\\f\\x0B]*$'))"


def with_clean(header, body):
    return header + "WITH " + CLEAN + "\n" + body


queries = {
    "daily_active_users": ("-- Exact distinct signed-in users, devices and IPs per UTC day of clean views.\n" + HEADER,
        "SELECT CAST(event_time AS DATE) AS event_date,\n"
        "       count(DISTINCT CASE WHEN " + SIGNED_IN + " THEN " + surrogate_key("user_id_db") + " END) AS users,\n"
        "       count(DISTINCT device_id) AS devices, count(DISTINCT ip) AS ips, count(*) AS views\n"
        "FROM clean WHERE event_time IS NOT NULL GROUP BY 1\n"),
    "hourly_traffic": ("-- Views per UTC hour of clean views, and those made by bots.\n",
        "SELECT date_trunc('hour', event_time) AS hour, count(*) AS views,\n"
        "       count(*) FILTER (WHERE contains(lower(user_agent), 'bot')) AS bot_views\n"
        "FROM clean WHERE event_time IS NOT NULL GROUP BY 1\n"),
    "bot_traffic": ("-- Daily views, bot views, bot share and bot devices of clean views.\n",
        "SELECT CAST(event_time AS DATE) AS event_date, count(*) AS views,\n"
        "       count(*) FILTER (WHERE contains(lower(user_agent), 'bot')) AS bot_views,\n"
        "       count(*) FILTER (WHERE contains(lower(user_agent), 'bot')) / count(*) AS bot_share,\n"
        "       count(DISTINCT CASE WHEN contains(lower(user_agent), 'bot') THEN device_id END) AS bot_devices\n"
        "FROM clean WHERE event_time IS NOT NULL GROUP BY 1\n"),
    "referrer_breakdown": ("-- Views and devices per referring host of clean views.\n",
        "SELECT CASE WHEN referrer_url IS NULL THEN '(direct)'\n"
        "            WHEN coalesce(lower(regexp_extract(referrer_url, '://([^/?#:]*)', 1)), '') = '' THEN '(unparsed)'\n"
        "            ELSE lower(regexp_extract(referrer_url, '://([^/?#:]*)', 1)) END AS host,\n"
        "       count(*) AS views, count(DISTINCT device_id) AS devices\n"
        "FROM clean GROUP BY 1\n"),
    "utm_campaign_views": ("-- Views and devices per trimmed, lower-cased campaign source and medium.\n",
        "SELECT lower(regexp_replace(utm_source, '^\\s+|\\s+$', '', 'g')) AS utm_source,\n"
        "       lower(regexp_replace(utm_medium, '^\\s+|\\s+$', '', 'g')) AS utm_medium,\n"
        "       count(*) AS views, count(DISTINCT device_id) AS devices\n"
        "FROM clean GROUP BY 1, 2\n"),
    "late_arrivals": ("-- Per event day: events, events over an hour late, and the longest delay in seconds.\n",
        "SELECT CAST(event_time AS DATE) AS event_date, count(*) AS events,\n"
        "       count(*) FILTER (WHERE epoch_us(record_time) - epoch_us(event_time) > 3600000000) AS late,\n"
        "       CAST(max(CASE WHEN epoch_us(record_time) > epoch_us(event_time)\n"
        "                     THEN floor((epoch_us(record_time) - epoch_us(event_time)) / 1000000) END) AS BIGINT)\n"
        "           AS max_delay_seconds\n"
        "FROM clean WHERE event_time IS NOT NULL GROUP BY 1\n"),
}
for name, (header, body) in queries.items():
    open(out + name + ".sql", "w").write(with_clean(header, body))

TRIM = "regexp_replace({c}, '^[ \\t\\n\\r\\f\\x0B]+|[ \\t\\n\\r\\f\\x0B]+$', '', 'g')"
BROWSER = """CASE WHEN user_agent IS NULL THEN NULL
            WHEN contains(user_agent, 'Googlebot') THEN 'Googlebot'
            WHEN contains(user_agent, 'Edg/') THEN 'Edge'
            WHEN contains(user_agent, 'OPR/') THEN 'Opera'
            WHEN contains(user_agent, 'Firefox/') THEN 'Firefox'
            WHEN contains(user_agent, 'Chrome/') AND contains(user_agent, 'Mobile') THEN 'Chrome Mobile'
            WHEN contains(user_agent, 'Chrome/') THEN 'Chrome'
            WHEN contains(user_agent, 'Safari/') AND contains(user_agent, 'Mobile') THEN 'Mobile Safari'
            WHEN contains(user_agent, 'Safari/') THEN 'Safari'
            ELSE 'Other' END"""
more = {
    "daily_product_views": ("-- Views and distinct devices per product per UTC day of clean views.\n" + HEADER,
        "SELECT CAST(event_time AS DATE) AS event_date, " + surrogate_key("product_id") + " AS product_id,\n"
        "       count(*) AS views, count(DISTINCT device_id) AS devices\n"
        "FROM clean WHERE event_time IS NOT NULL AND product_id IS NOT NULL GROUP BY 1, 2\n"),
    "daily_store_views": ("-- Views, devices and signed-in users per store per UTC day of clean views.\n" + HEADER,
        "SELECT CAST(event_time AS DATE) AS event_date, " + surrogate_key("store_id") + " AS store_id,\n"
        "       count(*) AS views, count(DISTINCT device_id) AS devices,\n"
        "       count(DISTINCT CASE WHEN " + SIGNED_IN + " THEN " + surrogate_key("user_id_db") + " END) AS users\n"
        "FROM clean WHERE event_time IS NOT NULL AND store_id IS NOT NULL GROUP BY 1, 2\n"),
    "collection_funnel": ("-- Distinct devices per day reaching each shopping stage.\n",
        "SELECT CAST(event_time AS DATE) AS event_date, count(DISTINCT device_id) AS all_devices,\n"
        "       count(DISTINCT device_id) FILTER (WHERE collection = 'product_detail_view') AS detail_devices,\n"
        "       count(DISTINCT device_id) FILTER (WHERE collection = 'option_select') AS option_devices,\n"
        "       count(DISTINCT device_id) FILTER (WHERE collection = 'cart_add') AS cart_devices,\n"
        "       count(DISTINCT device_id) FILTER (WHERE collection = 'checkout_view') AS checkout_devices\n"
        "FROM clean WHERE event_time IS NOT NULL AND device_id IS NOT NULL GROUP BY 1\n"),
    "views_cube": ("-- Views over every grouping of day, store and event kind, with the grouping bits.\n" + HEADER,
        "SELECT event_date, store_id, collection, CAST(GROUPING(event_date, store_id, collection) AS INTEGER) AS grouping_id,\n"
        "       count(*) AS views\n"
        "FROM (SELECT CAST(event_time AS DATE) AS event_date,\n"
        "             CASE WHEN store_id IS NOT NULL THEN " + surrogate_key("store_id") + " END AS store_id, collection\n"
        "      FROM clean WHERE event_time IS NOT NULL)\n"
        "GROUP BY CUBE (event_date, store_id, collection)\n"),
    "top_ips": ("-- The twenty most active IP addresses, boundary ties included.\n",
        "SELECT ip, views, devices, CAST(rank AS INTEGER) AS rank FROM (\n"
        "    SELECT ip, count(*) AS views, count(DISTINCT device_id) AS devices,\n"
        "           rank() OVER (ORDER BY count(*) DESC) AS rank\n"
        "    FROM clean WHERE ip IS NOT NULL GROUP BY ip)\n"
        "WHERE rank <= 20\n"),
    "top_products_per_day": ("-- The ten most viewed products of each UTC day, ties included.\n" + HEADER,
        "SELECT event_date, product_id, views, CAST(rank AS INTEGER) AS rank FROM (\n"
        "    SELECT event_date, product_id, views, rank() OVER (PARTITION BY event_date ORDER BY views DESC) AS rank\n"
        "    FROM (SELECT CAST(event_time AS DATE) AS event_date, " + surrogate_key("product_id") + " AS product_id,\n"
        "                 count(*) AS views\n"
        "          FROM clean WHERE event_time IS NOT NULL AND product_id IS NOT NULL GROUP BY 1, 2))\n"
        "WHERE rank <= 10\n"),
    "recommendation_engagement": ("-- Recommendations shown and clicked per product, with the click rate.\n" + HEADER,
        "SELECT product_id, shown, clicks, CASE WHEN shown > 0 THEN clicks / shown END AS click_rate FROM (\n"
        "    SELECT " + surrogate_key("product_id") + " AS product_id,\n"
        "           count(*) FILTER (WHERE lower(" + TRIM.format(c="show_recommendation") + ") = 'true') AS shown,\n"
        "           count(*) FILTER (WHERE collection = 'recommendation_click') AS clicks\n"
        "    FROM clean WHERE product_id IS NOT NULL GROUP BY 1)\n"),
    "time_unit_anomalies": ("-- Events timed before 2000 or more than five minutes ahead of their arrival.\n",
        "SELECT original_id, api_version, event_time, record_time,\n"
        "       CASE WHEN event_time < TIMESTAMP '2000-01-01' THEN 'before_2000' ELSE 'ahead_of_arrival' END AS anomaly\n"
        "FROM clean\n"
        "WHERE event_time IS NOT NULL\n"
        "  AND (event_time < TIMESTAMP '2000-01-01' OR epoch_us(event_time) > epoch_us(record_time) + 300000000)\n"),
    "browser_daily_views": ("-- Views and devices per browser family per UTC day.\n",
        "SELECT CAST(event_time AS DATE) AS event_date, " + BROWSER + " AS browser_family,\n"
        "       count(*) AS views, count(DISTINCT device_id) AS devices\n"
        "FROM clean WHERE event_time IS NOT NULL GROUP BY 1, 2\n"),
}
for name, (header, body) in more.items():
    open(out + name + ".sql", "w").write(with_clean(header, body))


SESSIONS = """, timed AS (
    SELECT * FROM clean WHERE event_time IS NOT NULL AND device_id IS NOT NULL
), breaks AS (
    SELECT *, CASE WHEN lag(event_time) OVER (PARTITION BY device_id ORDER BY event_time) IS NULL
                     OR epoch_us(event_time) - epoch_us(lag(event_time) OVER (PARTITION BY device_id ORDER BY event_time))
                        > 1800000000 THEN 1 ELSE 0 END AS brk
    FROM timed
), numbered AS (
    SELECT *, sum(brk) OVER (PARTITION BY device_id ORDER BY event_time) AS session_index FROM breaks
), sessions AS (
    SELECT *, min(event_time) OVER (PARTITION BY device_id, session_index) AS session_start FROM numbered
)"""

HUMAN = """, human AS (
    SELECT * FROM sessions
    WHERE (device_id, session_start) NOT IN (
        SELECT device_id, session_start FROM sessions WHERE contains(lower(user_agent), 'bot'))
      AND product_id IS NOT NULL
)"""

session_queries = {
    "sessionize_views": ("-- Every timed view of a device with its session start and index (30-minute gaps).\n",
        SESSIONS + "\nSELECT device_id, original_id, event_time, session_start, CAST(session_index AS INTEGER) AS session_index\n"
        "FROM sessions\n"),
    "session_summary": ("-- One row per session: end, views, distinct products and whole-second duration.\n" + HEADER,
        SESSIONS + "\nSELECT device_id, session_start, max(event_time) AS session_end, count(*) AS views,\n"
        "       count(DISTINCT CASE WHEN product_id IS NOT NULL THEN " + surrogate_key("product_id") + " END) AS products,\n"
        "       CAST(floor((epoch_us(max(event_time)) - epoch_us(session_start)) / 1000000) AS BIGINT) AS duration_seconds\n"
        "FROM sessions GROUP BY device_id, session_start\n"),
    "bounce_rate": ("-- Sessions, single-view sessions and their share per UTC day of session start.\n",
        SESSIONS + ", per_session AS (SELECT device_id, session_start, count(*) AS views FROM sessions GROUP BY ALL)\n"
        "SELECT CAST(session_start AS DATE) AS session_date, count(*) AS sessions,\n"
        "       count(*) FILTER (WHERE views = 1) AS bounces, count(*) FILTER (WHERE views = 1) / count(*) AS bounce_rate\n"
        "FROM per_session GROUP BY 1\n"),
    "product_covisits": ("-- Product pairs seen together in at least two sessions without bot user agents.\n" + HEADER,
        SESSIONS + HUMAN + ", sp AS (\n"
        "    SELECT DISTINCT device_id, session_start, " + surrogate_key("product_id") + " AS product FROM human)\n"
        "SELECT a.product AS product_a, b.product AS product_b, count(*) AS sessions\n"
        "FROM sp a JOIN sp b ON a.device_id = b.device_id AND a.session_start = b.session_start AND a.product < b.product\n"
        "GROUP BY 1, 2 HAVING count(*) >= 2\n"),
    "next_product_transitions": ("-- Counts of (product, next different product) within sessions without bots.\n" + HEADER,
        SESSIONS + HUMAN + ", keyed AS (\n"
        "    SELECT *, " + surrogate_key("product_id") + " AS product,\n"
        "           lag(" + surrogate_key("product_id") + ") OVER (PARTITION BY device_id, session_start\n"
        "               ORDER BY event_time, original_id NULLS FIRST, current_url NULLS FIRST) AS prev\n"
        "    FROM human)\n"
        "SELECT prev AS from_product, product AS to_product, count(*) AS transitions\n"
        "FROM keyed WHERE prev IS NOT NULL AND prev <> product GROUP BY 1, 2\n"),
    "store_moving_average": ("-- Daily store views with the trailing seven-day average (missing days count 0).\n" + HEADER,
        ", daily AS (\n"
        "    SELECT " + surrogate_key("store_id") + " AS store_id, CAST(event_time AS DATE) AS event_date, count(*) AS views\n"
        "    FROM clean WHERE event_time IS NOT NULL AND store_id IS NOT NULL GROUP BY 1, 2)\n"
        "SELECT store_id, event_date, views,\n"
        "       sum(views) OVER (PARTITION BY store_id ORDER BY event_date\n"
        "                        RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) / 7 AS avg_7d\n"
        "FROM daily\n"),
    "user_retention_cohorts": ("-- Active signed-in users per (week of first view, weeks since), with cohort sizes.\n" + HEADER,
        ", weeks AS (\n"
        "    SELECT DISTINCT " + surrogate_key("user_id_db") + " AS u, CAST(date_trunc('week', event_time) AS DATE) AS week\n"
        "    FROM clean WHERE event_time IS NOT NULL AND " + SIGNED_IN + "\n"
        "), cohorts AS (SELECT u, min(week) AS cohort_week FROM weeks GROUP BY u)\n"
        "SELECT c.cohort_week, CAST((w.week - c.cohort_week) // 7 AS INTEGER) AS week_offset, count(*) AS active_users,\n"
        "       (SELECT count(*) FROM cohorts c2 WHERE c2.cohort_week = c.cohort_week) AS cohort_size\n"
        "FROM weeks w JOIN cohorts c USING (u) GROUP BY 1, 2\n"),
    "dim_user_history": ("-- Validity periods of each signed-in user's normalised email address.\n" + HEADER,
        ", rows_ AS (\n"
        "    SELECT " + surrogate_key("user_id_db") + " AS user_id,\n"
        "           lower(" + TRIM.format(c="email_address") + ") AS email_address, event_time\n"
        "    FROM clean WHERE event_time IS NOT NULL AND email_address IS NOT NULL AND " + SIGNED_IN + "\n"
        "), starts AS (\n"
        "    SELECT user_id, email_address, event_time AS valid_from,\n"
        "           lag(email_address) OVER (PARTITION BY user_id ORDER BY event_time, email_address) AS prev\n"
        "    FROM rows_)\n"
        "SELECT user_id, email_address, valid_from,\n"
        "       lead(valid_from) OVER (PARTITION BY user_id ORDER BY valid_from, email_address) AS valid_to,\n"
        "       lead(valid_from) OVER (PARTITION BY user_id ORDER BY valid_from, email_address) IS NULL AS is_current\n"
        "FROM starts WHERE prev IS NULL OR prev <> email_address\n"),
}
for name, (header, body) in session_queries.items():
    open(out + name + ".sql", "w").write(header + "WITH " + CLEAN + body)


REASON = """CASE WHEN value IS NULL THEN 'null_payload'
                WHEN try(decode(value)) IS NULL THEN 'invalid_utf8'
                WHEN NOT json_valid(decode(value))
                     OR regexp_matches(regexp_replace(decode(value), '"(?:[^"\\\\]|\\\\.)*"', '', 'g'), '(NaN|Infinity)')
                     THEN 'invalid_json'
                WHEN json_type(decode(value)) = 'NULL' THEN 'json_null' END"""

OBJECTS = """objects AS (
    SELECT "partition", "offset", CAST(decode(value) AS JSON) AS j
    FROM (SELECT DISTINCT topic, "partition", "offset", value FROM view_messages)
    WHERE (""" + REASON + """) IS NULL AND json_type(decode(value)) = 'OBJECT'
)"""

FIELD_LIST = ", ".join("'" + f + "'" for f in ["_id", "time_stamp", "ip", "user_agent", "resolution", "user_id_db",
                                            "device_id", "api_version", "store_id", "local_time", "show_recommendation",
                                            "current_url", "referrer_url", "email_address", "recommendation",
                                            "utm_source", "utm_medium", "collection", "product_id", "option", "id"])

quality_queries = {
    "validate_messages": ("-- Accepted or rejected, with the first failing check, per distinct record.\n",
        "WITH r AS (SELECT DISTINCT topic, \"partition\", \"offset\", value FROM view_messages)\n"
        "SELECT \"partition\", \"offset\", (" + REASON + ") IS NULL AS accepted, " + REASON + " AS reason FROM r\n"),
    "quarantine_stats": ("-- Rejected distinct records per record hour and reason, with their share of the hour.\n",
        "WITH r AS (\n"
        "    SELECT date_trunc('hour', \"timestamp\" AT TIME ZONE 'UTC') AS hour, " + REASON + " AS reason\n"
        "    FROM (SELECT DISTINCT topic, \"partition\", \"offset\", \"timestamp\", value FROM view_messages))\n"
        "SELECT hour, reason, count(*) AS rejected,\n"
        "       count(*) / (SELECT count(*) FROM r r2 WHERE r2.hour = r.hour) AS share\n"
        "FROM r WHERE reason IS NOT NULL GROUP BY hour, reason\n"),
    "field_type_drift": ("-- Records per (schema field, JSON type it arrives with) among accepted objects.\n",
        "WITH " + OBJECTS + ", kv AS (SELECT unnest(json_keys(j)) AS field, j FROM objects)\n"
        "SELECT field, CASE json_type(j, '$.\"' || field || '\"')\n"
        "                WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'OBJECT' THEN 'object'\n"
        "                WHEN 'ARRAY' THEN 'array' WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type,\n"
        "       count(*) AS messages\n"
        "FROM kv WHERE field IN (" + FIELD_LIST + ") GROUP BY 1, 2\n"),
    "unknown_fields": ("-- Top-level payload keys outside the event schema, with the records carrying them.\n",
        "WITH " + OBJECTS + "\n"
        "SELECT field, count(*) AS messages\n"
        "FROM (SELECT unnest(json_keys(j)) AS field FROM objects)\n"
        "WHERE field NOT IN (" + FIELD_LIST + ") GROUP BY field\n"),
    "key_collisions": ("-- Surrogate keys reached by two or more distinct raw id texts (NULL counts as one).\n" + HEADER,
        ", ids AS (\n"
        "    SELECT 'product' AS dimension, product_id AS raw FROM clean UNION ALL\n"
        "    SELECT 'store', store_id FROM clean UNION ALL\n"
        "    SELECT 'user', user_id_db FROM clean UNION ALL\n"
        "    SELECT 'device', device_id FROM clean\n"
        "), per_text AS (SELECT dimension, raw, count(*) AS n FROM ids GROUP BY ALL)\n"
        "SELECT dimension, " + surrogate_key("raw") + " AS key_value, count(*) AS raw_texts, sum(n) AS rows\n"
        "FROM per_text GROUP BY 1, 2 HAVING count(*) >= 2\n"),
    "local_time_offset": ("-- Client UTC offset in minutes from local wall-clock text, rounded to 15 minutes.\n",
        "\nSELECT original_id, device_id, event_time, local_time,\n"
        "       CAST(round((epoch(try_strptime(local_time, '%Y-%m-%d %H:%M:%S'))\n"
        "                   - floor(epoch_us(event_time) / 1000000)) / 900) * 15 AS INTEGER) AS offset_minutes\n"
        "FROM clean WHERE event_time IS NOT NULL\n"),
}
for name, (header, body) in quality_queries.items():
    if name in ("key_collisions", "local_time_offset"):
        open(out + name + ".sql", "w").write(header + "WITH " + CLEAN + body)
    else:
        open(out + name + ".sql", "w").write(header + body)
