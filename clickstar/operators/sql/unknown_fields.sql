-- Top-level payload keys outside the event schema, with the records carrying them.
WITH objects AS (
    SELECT "partition", "offset", CAST(decode(value) AS JSON) AS j
    FROM (SELECT DISTINCT topic, "partition", "offset", value FROM view_messages)
    WHERE (CASE WHEN value IS NULL THEN 'null_payload'
                WHEN try(decode(value)) IS NULL THEN 'invalid_utf8'
                WHEN NOT json_valid(decode(value))
                     OR regexp_matches(regexp_replace(decode(value), '"(?:[^"\\]|\\.)*"', '', 'g'), '(NaN|Infinity)')
                     THEN 'invalid_json'
                WHEN json_type(decode(value)) = 'NULL' THEN 'json_null' END) IS NULL AND json_type(decode(value)) = 'OBJECT'
)
SELECT field, count(*) AS messages
FROM (SELECT unnest(json_keys(j)) AS field FROM objects)
WHERE field NOT IN ('_id', 'time_stamp', 'ip', 'user_agent', 'resolution', 'user_id_db', 'device_id', 'api_version', 'store_id', 'local_time', 'show_recommendation', 'current_url', 'referrer_url', 'email_address', 'recommendation', 'utm_source', 'utm_medium', 'collection', 'product_id', 'option', 'id') GROUP BY field
