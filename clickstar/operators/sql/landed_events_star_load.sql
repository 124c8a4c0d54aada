-- View facts of landed events: surrogate keys, date key, view id and second-floored time.
-- Spark's hash() is Murmur3 x86_32 with seed 42 over the UTF-8 bytes, mixing each tail byte
-- as its own sign-extended word; it is written out below with list lambdas.
WITH t AS (SELECT *, CASE WHEN NOT isnan(time_stamp) AND time_stamp / 1000 * 1000000 BETWEEN -62135596800000000 AND 253402300799999999 THEN CAST(trunc(time_stamp / 1000 * 1000000) AS BIGINT) END AS us FROM landed_events)
SELECT CAST((list_transform([(CASE WHEN (coalesce(_id, concat_ws('-', ip, strftime(make_timestamp(us), '%Y-%m-%d %H:%M:%S') || CASE WHEN (((us) % 1000000) + 1000000) % 1000000 = 0 THEN '' ELSE '.' || rtrim(lpad(CAST((((us) % 1000000) + 1000000) % 1000000 AS VARCHAR), 6, '0'), '0') END))) IS NULL THEN 42 ELSE (list_transform([hex(encode(coalesce(_id, concat_ws('-', ip, strftime(make_timestamp(us), '%Y-%m-%d %H:%M:%S') || CASE WHEN (((us) % 1000000) + 1000000) % 1000000 = 0 THEN '' ELSE '.' || rtrim(lpad(CAST((((us) % 1000000) + 1000000) % 1000000 AS VARCHAR), 6, '0'), '0') END))))], lambda hx: (list_transform([list_transform(range(length(hx) // 2), lambda p: ('0x' || substr(hx, 2 * p + 1, 2))::INTEGER)], lambda bs: (list_transform([xor(list_reduce(list_prepend(42::UBIGINT, list_concat(list_transform(range(len(bs) // 4), lambda j: bs[4 * j + 1]::UBIGINT | (bs[4 * j + 2]::UBIGINT << 8) | (bs[4 * j + 3]::UBIGINT << 16) | (bs[4 * j + 4]::UBIGINT << 24)), list_transform(range((len(bs) // 4) * 4, len(bs)), lambda i: (CASE WHEN bs[i + 1] >= 128 THEN bs[i + 1] + 4294967040 ELSE bs[i + 1] END)::UBIGINT))), lambda h, k: (list_transform([(k * 3432918353::UBIGINT) % 4294967296::UBIGINT], lambda a: (list_transform([((((a << 15) | (a >> 17)) & 4294967295::UBIGINT) * 461845907::UBIGINT) % 4294967296::UBIGINT], lambda k1: (list_transform([xor(h, k1)], lambda x: ((((x << 13) | (x >> 19)) & 4294967295::UBIGINT) * 5::UBIGINT + 3864292196::UBIGINT) % 4294967296::UBIGINT))[1]))[1]))[1]), len(bs)::UBIGINT)], lambda f1: (list_transform([xor(f1, f1 >> 16)], lambda f2: (list_transform([(f2 * 2246822507::UBIGINT) % 4294967296::UBIGINT], lambda f3: (list_transform([xor(f3, f3 >> 13)], lambda f4: (list_transform([(f4 * 3266489909::UBIGINT) % 4294967296::UBIGINT], lambda f5: (list_transform([xor(f5, f5 >> 16)], lambda f6: CASE WHEN f6 >= 2147483648 THEN f6::BIGINT - 4294967296 ELSE f6::BIGINT END))[1]))[1]))[1]))[1]))[1]))[1]))[1]))[1] END)], lambda ph: CASE WHEN ph = -2147483648 THEN ph ELSE abs(ph) END))[1] AS INTEGER) AS view_id,
       CAST(coalesce(CASE WHEN regexp_matches(product_id, '^[ \t\n\r\f\x0B]*([+-]?)(?:([0-9]+)(?:\.[0-9]*)?|\.[0-9]*)[ \t\n\r\f\x0B]*$') THEN TRY_CAST(regexp_extract(product_id, '^[ \t\n\r\f\x0B]*([+-]?)(?:([0-9]+)(?:\.[0-9]*)?|\.[0-9]*)[ \t\n\r\f\x0B]*$', 1) || '0' || regexp_extract(product_id, '^[ \t\n\r\f\x0B]*([+-]?)(?:([0-9]+)(?:\.[0-9]*)?|\.[0-9]*)[ \t\n\r\f\x0B]*$', 2) AS INTEGER) END, (list_transform([(CASE WHEN (product_id) IS NULL THEN 42 ELSE (list_transform([hex(encode(product_id))], lambda hx: (list_transform([list_transform(range(length(hx) // 2), lambda p: ('0x' || substr(hx, 2 * p + 1, 2))::INTEGER)], lambda bs: (list_transform([xor(list_reduce(list_prepend(42::UBIGINT, list_concat(list_transform(range(len(bs) // 4), lambda j: bs[4 * j + 1]::UBIGINT | (bs[4 * j + 2]::UBIGINT << 8) | (bs[4 * j + 3]::UBIGINT << 16) | (bs[4 * j + 4]::UBIGINT << 24)), list_transform(range((len(bs) // 4) * 4, len(bs)), lambda i: (CASE WHEN bs[i + 1] >= 128 THEN bs[i + 1] + 4294967040 ELSE bs[i + 1] END)::UBIGINT))), lambda h, k: (list_transform([(k * 3432918353::UBIGINT) % 4294967296::UBIGINT], lambda a: (list_transform([((((a << 15) | (a >> 17)) & 4294967295::UBIGINT) * 461845907::UBIGINT) % 4294967296::UBIGINT], lambda k1: (list_transform([xor(h, k1)], lambda x: ((((x << 13) | (x >> 19)) & 4294967295::UBIGINT) * 5::UBIGINT + 3864292196::UBIGINT) % 4294967296::UBIGINT))[1]))[1]))[1]), len(bs)::UBIGINT)], lambda f1: (list_transform([xor(f1, f1 >> 16)], lambda f2: (list_transform([(f2 * 2246822507::UBIGINT) % 4294967296::UBIGINT], lambda f3: (list_transform([xor(f3, f3 >> 13)], lambda f4: (list_transform([(f4 * 3266489909::UBIGINT) % 4294967296::UBIGINT], lambda f5: (list_transform([xor(f5, f5 >> 16)], lambda f6: CASE WHEN f6 >= 2147483648 THEN f6::BIGINT - 4294967296 ELSE f6::BIGINT END))[1]))[1]))[1]))[1]))[1]))[1]))[1]))[1] END)], lambda ph: CASE WHEN ph = -2147483648 THEN ph ELSE abs(ph) END))[1]) AS INTEGER) AS product_id,
       CAST(coalesce(CASE WHEN regexp_matches(device_id, '^[ \t\n\r\f\x0B]*([+-]?)(?:([0-9]+)(?:\.[0-9]*)?|\.[0-9]*)[ \t\n\r\f\x0B]*$') THEN TRY_CAST(regexp_extract(device_id, '^[ \t\n\r\f\x0B]*([+-]?)(?:([0-9]+)(?:\.[0-9]*)?|\.[0-9]*)[ \t\n\r\f\x0B]*$', 1) || '0' || regexp_extract(device_id, '^[ \t\n\r\f\x0B]*([+-]?)(?:([0-9]+)(?:\.[0-9]*)?|\.[0-9]*)[ \t\n\r\f\x0B]*$', 2) AS INTEGER) END, (list_transform([(CASE WHEN (device_id) IS NULL THEN 42 ELSE (list_transform([hex(encode(device_id))], lambda hx: (list_transform([list_transform(range(length(hx) // 2), lambda p: ('0x' || substr(hx, 2 * p + 1, 2))::INTEGER)], lambda bs: (list_transform([xor(list_reduce(list_prepend(42::UBIGINT, list_concat(list_transform(range(len(bs) // 4), lambda j: bs[4 * j + 1]::UBIGINT | (bs[4 * j + 2]::UBIGINT << 8) | (bs[4 * j + 3]::UBIGINT << 16) | (bs[4 * j + 4]::UBIGINT << 24)), list_transform(range((len(bs) // 4) * 4, len(bs)), lambda i: (CASE WHEN bs[i + 1] >= 128 THEN bs[i + 1] + 4294967040 ELSE bs[i + 1] END)::UBIGINT))), lambda h, k: (list_transform([(k * 3432918353::UBIGINT) % 4294967296::UBIGINT], lambda a: (list_transform([((((a << 15) | (a >> 17)) & 4294967295::UBIGINT) * 461845907::UBIGINT) % 4294967296::UBIGINT], lambda k1: (list_transform([xor(h, k1)], lambda x: ((((x << 13) | (x >> 19)) & 4294967295::UBIGINT) * 5::UBIGINT + 3864292196::UBIGINT) % 4294967296::UBIGINT))[1]))[1]))[1]), len(bs)::UBIGINT)], lambda f1: (list_transform([xor(f1, f1 >> 16)], lambda f2: (list_transform([(f2 * 2246822507::UBIGINT) % 4294967296::UBIGINT], lambda f3: (list_transform([xor(f3, f3 >> 13)], lambda f4: (list_transform([(f4 * 3266489909::UBIGINT) % 4294967296::UBIGINT], lambda f5: (list_transform([xor(f5, f5 >> 16)], lambda f6: CASE WHEN f6 >= 2147483648 THEN f6::BIGINT - 4294967296 ELSE f6::BIGINT END))[1]))[1]))[1]))[1]))[1]))[1]))[1]))[1] END)], lambda ph: CASE WHEN ph = -2147483648 THEN ph ELSE abs(ph) END))[1]) AS INTEGER) AS device_id,
       CAST(year(make_timestamp(us)) * 10000 + month(make_timestamp(us)) * 100 + day(make_timestamp(us)) AS INTEGER) AS date_id,
       CAST(coalesce(CASE WHEN regexp_matches(store_id, '^[ \t\n\r\f\x0B]*([+-]?)(?:([0-9]+)(?:\.[0-9]*)?|\.[0-9]*)[ \t\n\r\f\x0B]*$') THEN TRY_CAST(regexp_extract(store_id, '^[ \t\n\r\f\x0B]*([+-]?)(?:([0-9]+)(?:\.[0-9]*)?|\.[0-9]*)[ \t\n\r\f\x0B]*$', 1) || '0' || regexp_extract(store_id, '^[ \t\n\r\f\x0B]*([+-]?)(?:([0-9]+)(?:\.[0-9]*)?|\.[0-9]*)[ \t\n\r\f\x0B]*$', 2) AS INTEGER) END, (list_transform([(CASE WHEN (store_id) IS NULL THEN 42 ELSE (list_transform([hex(encode(store_id))], lambda hx: (list_transform([list_transform(range(length(hx) // 2), lambda p: ('0x' || substr(hx, 2 * p + 1, 2))::INTEGER)], lambda bs: (list_transform([xor(list_reduce(list_prepend(42::UBIGINT, list_concat(list_transform(range(len(bs) // 4), lambda j: bs[4 * j + 1]::UBIGINT | (bs[4 * j + 2]::UBIGINT << 8) | (bs[4 * j + 3]::UBIGINT << 16) | (bs[4 * j + 4]::UBIGINT << 24)), list_transform(range((len(bs) // 4) * 4, len(bs)), lambda i: (CASE WHEN bs[i + 1] >= 128 THEN bs[i + 1] + 4294967040 ELSE bs[i + 1] END)::UBIGINT))), lambda h, k: (list_transform([(k * 3432918353::UBIGINT) % 4294967296::UBIGINT], lambda a: (list_transform([((((a << 15) | (a >> 17)) & 4294967295::UBIGINT) * 461845907::UBIGINT) % 4294967296::UBIGINT], lambda k1: (list_transform([xor(h, k1)], lambda x: ((((x << 13) | (x >> 19)) & 4294967295::UBIGINT) * 5::UBIGINT + 3864292196::UBIGINT) % 4294967296::UBIGINT))[1]))[1]))[1]), len(bs)::UBIGINT)], lambda f1: (list_transform([xor(f1, f1 >> 16)], lambda f2: (list_transform([(f2 * 2246822507::UBIGINT) % 4294967296::UBIGINT], lambda f3: (list_transform([xor(f3, f3 >> 13)], lambda f4: (list_transform([(f4 * 3266489909::UBIGINT) % 4294967296::UBIGINT], lambda f5: (list_transform([xor(f5, f5 >> 16)], lambda f6: CASE WHEN f6 >= 2147483648 THEN f6::BIGINT - 4294967296 ELSE f6::BIGINT END))[1]))[1]))[1]))[1]))[1]))[1]))[1]))[1] END)], lambda ph: CASE WHEN ph = -2147483648 THEN ph ELSE abs(ph) END))[1]) AS INTEGER) AS store_id,
       CAST(coalesce(CASE WHEN regexp_matches(user_id_db, '^[ \t\n\r\f\x0B]*([+-]?)(?:([0-9]+)(?:\.[0-9]*)?|\.[0-9]*)[ \t\n\r\f\x0B]*$') THEN TRY_CAST(regexp_extract(user_id_db, '^[ \t\n\r\f\x0B]*([+-]?)(?:([0-9]+)(?:\.[0-9]*)?|\.[0-9]*)[ \t\n\r\f\x0B]*$', 1) || '0' || regexp_extract(user_id_db, '^[ \t\n\r\f\x0B]*([+-]?)(?:([0-9]+)(?:\.[0-9]*)?|\.[0-9]*)[ \t\n\r\f\x0B]*$', 2) AS INTEGER) END, (list_transform([(CASE WHEN (user_id_db) IS NULL THEN 42 ELSE (list_transform([hex(encode(user_id_db))], lambda hx: (list_transform([list_transform(range(length(hx) // 2), lambda p: ('0x' || substr(hx, 2 * p + 1, 2))::INTEGER)], lambda bs: (list_transform([xor(list_reduce(list_prepend(42::UBIGINT, list_concat(list_transform(range(len(bs) // 4), lambda j: bs[4 * j + 1]::UBIGINT | (bs[4 * j + 2]::UBIGINT << 8) | (bs[4 * j + 3]::UBIGINT << 16) | (bs[4 * j + 4]::UBIGINT << 24)), list_transform(range((len(bs) // 4) * 4, len(bs)), lambda i: (CASE WHEN bs[i + 1] >= 128 THEN bs[i + 1] + 4294967040 ELSE bs[i + 1] END)::UBIGINT))), lambda h, k: (list_transform([(k * 3432918353::UBIGINT) % 4294967296::UBIGINT], lambda a: (list_transform([((((a << 15) | (a >> 17)) & 4294967295::UBIGINT) * 461845907::UBIGINT) % 4294967296::UBIGINT], lambda k1: (list_transform([xor(h, k1)], lambda x: ((((x << 13) | (x >> 19)) & 4294967295::UBIGINT) * 5::UBIGINT + 3864292196::UBIGINT) % 4294967296::UBIGINT))[1]))[1]))[1]), len(bs)::UBIGINT)], lambda f1: (list_transform([xor(f1, f1 >> 16)], lambda f2: (list_transform([(f2 * 2246822507::UBIGINT) % 4294967296::UBIGINT], lambda f3: (list_transform([xor(f3, f3 >> 13)], lambda f4: (list_transform([(f4 * 3266489909::UBIGINT) % 4294967296::UBIGINT], lambda f5: (list_transform([xor(f5, f5 >> 16)], lambda f6: CASE WHEN f6 >= 2147483648 THEN f6::BIGINT - 4294967296 ELSE f6::BIGINT END))[1]))[1]))[1]))[1]))[1]))[1]))[1]))[1] END)], lambda ph: CASE WHEN ph = -2147483648 THEN ph ELSE abs(ph) END))[1]) AS INTEGER) AS user_id,
       CAST(NULL AS INTEGER) AS location_id, ip AS ip_address, api_version, referrer_url,
       CAST(floor(us / 1000000) AS BIGINT) * 1000 AS time_stamp
FROM t
