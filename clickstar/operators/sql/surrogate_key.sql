-- Key of every distinct id text: the integer it spells, else the absolute value of its hash.
-- Spark's hash() is Murmur3 x86_32 with seed 42 over the UTF-8 bytes, mixing each tail byte
-- as its own sign-extended word; it is written out below with list lambdas.
SELECT id_text, CAST(coalesce(CASE WHEN regexp_matches(id_text, '^[ \t\n\r\f\x0B]*([+-]?)(?:([0-9]+)(?:\.[0-9]*)?|\.[0-9]*)[ \t\n\r\f\x0B]*$') THEN TRY_CAST(regexp_extract(id_text, '^[ \t\n\r\f\x0B]*([+-]?)(?:([0-9]+)(?:\.[0-9]*)?|\.[0-9]*)[ \t\n\r\f\x0B]*$', 1) || '0' || regexp_extract(id_text, '^[ \t\n\r\f\x0B]*([+-]?)(?:([0-9]+)(?:\.[0-9]*)?|\.[0-9]*)[ \t\n\r\f\x0B]*$', 2) AS INTEGER) END, (list_transform([(CASE WHEN (id_text) IS NULL THEN 42 ELSE (list_transform([hex(encode(id_text))], lambda hx: (list_transform([list_transform(range(length(hx) // 2), lambda p: ('0x' || substr(hx, 2 * p + 1, 2))::INTEGER)], lambda bs: (list_transform([xor(list_reduce(list_prepend(42::UBIGINT, list_concat(list_transform(range(len(bs) // 4), lambda j: bs[4 * j + 1]::UBIGINT | (bs[4 * j + 2]::UBIGINT << 8) | (bs[4 * j + 3]::UBIGINT << 16) | (bs[4 * j + 4]::UBIGINT << 24)), list_transform(range((len(bs) // 4) * 4, len(bs)), lambda i: (CASE WHEN bs[i + 1] >= 128 THEN bs[i + 1] + 4294967040 ELSE bs[i + 1] END)::UBIGINT))), lambda h, k: (list_transform([(k * 3432918353::UBIGINT) % 4294967296::UBIGINT], lambda a: (list_transform([((((a << 15) | (a >> 17)) & 4294967295::UBIGINT) * 461845907::UBIGINT) % 4294967296::UBIGINT], lambda k1: (list_transform([xor(h, k1)], lambda x: ((((x << 13) | (x >> 19)) & 4294967295::UBIGINT) * 5::UBIGINT + 3864292196::UBIGINT) % 4294967296::UBIGINT))[1]))[1]))[1]), len(bs)::UBIGINT)], lambda f1: (list_transform([xor(f1, f1 >> 16)], lambda f2: (list_transform([(f2 * 2246822507::UBIGINT) % 4294967296::UBIGINT], lambda f3: (list_transform([xor(f3, f3 >> 13)], lambda f4: (list_transform([(f4 * 3266489909::UBIGINT) % 4294967296::UBIGINT], lambda f5: (list_transform([xor(f5, f5 >> 16)], lambda f6: CASE WHEN f6 >= 2147483648 THEN f6::BIGINT - 4294967296 ELSE f6::BIGINT END))[1]))[1]))[1]))[1]))[1]))[1]))[1]))[1] END)], lambda ph: CASE WHEN ph = -2147483648 THEN ph ELSE abs(ph) END))[1]) AS INTEGER) AS key
FROM (SELECT DISTINCT unnest([product_id, store_id, user_id_db, device_id]) AS id_text FROM landed_events)
