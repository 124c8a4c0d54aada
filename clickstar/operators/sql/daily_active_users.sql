-- Exact distinct signed-in users, devices and IPs per UTC day of clean views.
-- Spark's hash() is Murmur3 x86_32 with seed 42 over the UTF-8 bytes, mixing each tail byte
-- as its own sign-extended word; it is written out below with list lambdas.
WITH clean AS (
    -- Curated events of the distinct records whose payload is one strict JSON object, keeping the
    -- earliest copy (record time, partition, offset) of every event id; events without an id all stay.
    WITH recs AS (
        SELECT DISTINCT topic, "partition", "offset", "timestamp", value FROM view_messages WHERE value IS NOT NULL
    ), txt AS (
        SELECT *, try(decode(value)) AS t FROM recs
    ), objs AS (
        SELECT *, CAST(t AS JSON) AS j FROM txt
        WHERE t IS NOT NULL AND json_valid(t) AND json_type(t) = 'OBJECT'
          AND NOT regexp_matches(regexp_replace(t, '"(?:[^"\\]|\\.)*"', '', 'g'), '(NaN|Infinity)')
    ), fields AS (
        SELECT "partition", "offset", "timestamp" AT TIME ZONE 'UTC' AS record_time,
               CASE WHEN json_type(j, '$.time_stamp') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
                    THEN CAST(json_extract(j, '$.time_stamp') AS DOUBLE) END AS time_stamp,
               json_extract_string(j, '$._id') AS original_id,
               json_extract_string(j, '$.ip') AS ip,
               json_extract_string(j, '$.user_agent') AS user_agent,
               json_extract_string(j, '$.resolution') AS resolution,
               json_extract_string(j, '$.user_id_db') AS user_id_db,
               json_extract_string(j, '$.device_id') AS device_id,
               json_extract_string(j, '$.api_version') AS api_version,
               json_extract_string(j, '$.store_id') AS store_id,
               json_extract_string(j, '$.local_time') AS local_time,
               json_extract_string(j, '$.show_recommendation') AS show_recommendation,
               json_extract_string(j, '$.current_url') AS current_url,
               json_extract_string(j, '$.referrer_url') AS referrer_url,
               json_extract_string(j, '$.email_address') AS email_address,
               json_extract_string(j, '$.utm_source') AS utm_source,
               json_extract_string(j, '$.utm_medium') AS utm_medium,
               json_extract_string(j, '$.collection') AS collection,
               json_extract_string(j, '$.product_id') AS product_id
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
)
SELECT CAST(event_time AS DATE) AS event_date,
       count(DISTINCT CASE WHEN (user_id_db IS NOT NULL AND NOT regexp_matches(user_id_db, '^[ \t\n\r\f\x0B]*$')) THEN CAST(coalesce(CASE WHEN regexp_matches(user_id_db, '^[ \t\n\r\f\x0B]*([+-]?)(?:([0-9]+)(?:\.[0-9]*)?|\.[0-9]*)[ \t\n\r\f\x0B]*$') THEN TRY_CAST(regexp_extract(user_id_db, '^[ \t\n\r\f\x0B]*([+-]?)(?:([0-9]+)(?:\.[0-9]*)?|\.[0-9]*)[ \t\n\r\f\x0B]*$', 1) || '0' || regexp_extract(user_id_db, '^[ \t\n\r\f\x0B]*([+-]?)(?:([0-9]+)(?:\.[0-9]*)?|\.[0-9]*)[ \t\n\r\f\x0B]*$', 2) AS INTEGER) END, (list_transform([(CASE WHEN (user_id_db) IS NULL THEN 42 ELSE (list_transform([hex(encode(user_id_db))], lambda hx: (list_transform([list_transform(range(length(hx) // 2), lambda p: ('0x' || substr(hx, 2 * p + 1, 2))::INTEGER)], lambda bs: (list_transform([xor(list_reduce(list_prepend(42::UBIGINT, list_concat(list_transform(range(len(bs) // 4), lambda j: bs[4 * j + 1]::UBIGINT | (bs[4 * j + 2]::UBIGINT << 8) | (bs[4 * j + 3]::UBIGINT << 16) | (bs[4 * j + 4]::UBIGINT << 24)), list_transform(range((len(bs) // 4) * 4, len(bs)), lambda i: (CASE WHEN bs[i + 1] >= 128 THEN bs[i + 1] + 4294967040 ELSE bs[i + 1] END)::UBIGINT))), lambda h, k: (list_transform([(k * 3432918353::UBIGINT) % 4294967296::UBIGINT], lambda a: (list_transform([((((a << 15) | (a >> 17)) & 4294967295::UBIGINT) * 461845907::UBIGINT) % 4294967296::UBIGINT], lambda k1: (list_transform([xor(h, k1)], lambda x: ((((x << 13) | (x >> 19)) & 4294967295::UBIGINT) * 5::UBIGINT + 3864292196::UBIGINT) % 4294967296::UBIGINT))[1]))[1]))[1]), len(bs)::UBIGINT)], lambda f1: (list_transform([xor(f1, f1 >> 16)], lambda f2: (list_transform([(f2 * 2246822507::UBIGINT) % 4294967296::UBIGINT], lambda f3: (list_transform([xor(f3, f3 >> 13)], lambda f4: (list_transform([(f4 * 3266489909::UBIGINT) % 4294967296::UBIGINT], lambda f5: (list_transform([xor(f5, f5 >> 16)], lambda f6: CASE WHEN f6 >= 2147483648 THEN f6::BIGINT - 4294967296 ELSE f6::BIGINT END))[1]))[1]))[1]))[1]))[1]))[1]))[1]))[1] END)], lambda ph: CASE WHEN ph = -2147483648 THEN ph ELSE abs(ph) END))[1]) AS INTEGER) END) AS users,
       count(DISTINCT device_id) AS devices, count(DISTINCT ip) AS ips, count(*) AS views
FROM clean WHERE event_time IS NOT NULL GROUP BY 1
