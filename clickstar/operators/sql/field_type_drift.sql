-- Records per (schema field, JSON type it arrives with) among accepted objects.
WITH objects AS (
    SELECT "partition", "offset", CAST(decode(value) AS JSON) AS j
    FROM (SELECT DISTINCT topic, "partition", "offset", value FROM view_messages)
    WHERE (CASE WHEN value IS NULL THEN 'null_payload'
                WHEN try(decode(value)) IS NULL THEN 'invalid_utf8'
                WHEN NOT json_valid(decode(value))
                     OR regexp_matches(regexp_replace(decode(value), '"(?:[^"\\]|\\.)*"', '', 'g'), '(NaN|Infinity)')
                     THEN 'invalid_json'
                WHEN json_type(decode(value)) = 'NULL' THEN 'json_null' END) IS NULL AND json_type(decode(value)) = 'OBJECT'
), kv AS (SELECT unnest(json_keys(j)) AS field, j FROM objects)
SELECT field, CASE json_type(j, '$."' || field || '"')
                WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'OBJECT' THEN 'object'
                WHEN 'ARRAY' THEN 'array' WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type,
       count(*) AS messages
FROM kv WHERE field IN ('_id', 'time_stamp', 'ip', 'user_agent', 'resolution', 'user_id_db', 'device_id', 'api_version', 'store_id', 'local_time', 'show_recommendation', 'current_url', 'referrer_url', 'email_address', 'recommendation', 'utm_source', 'utm_medium', 'collection', 'product_id', 'option', 'id') GROUP BY 1, 2
