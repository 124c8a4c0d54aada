-- Accepted or rejected, with the first failing check, per distinct record.
WITH r AS (SELECT DISTINCT topic, "partition", "offset", value FROM view_messages)
SELECT "partition", "offset", (CASE WHEN value IS NULL THEN 'null_payload'
                WHEN try(decode(value)) IS NULL THEN 'invalid_utf8'
                WHEN NOT json_valid(decode(value))
                     OR regexp_matches(regexp_replace(decode(value), '"(?:[^"\\]|\\.)*"', '', 'g'), '(NaN|Infinity)')
                     THEN 'invalid_json'
                WHEN json_type(decode(value)) = 'NULL' THEN 'json_null' END) IS NULL AS accepted, CASE WHEN value IS NULL THEN 'null_payload'
                WHEN try(decode(value)) IS NULL THEN 'invalid_utf8'
                WHEN NOT json_valid(decode(value))
                     OR regexp_matches(regexp_replace(decode(value), '"(?:[^"\\]|\\.)*"', '', 'g'), '(NaN|Infinity)')
                     THEN 'invalid_json'
                WHEN json_type(decode(value)) = 'NULL' THEN 'json_null' END AS reason FROM r
