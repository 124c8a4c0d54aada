-- Rejected distinct records per record hour and reason, with their share of the hour.
WITH r AS (
    SELECT date_trunc('hour', "timestamp" AT TIME ZONE 'UTC') AS hour, CASE WHEN value IS NULL THEN 'null_payload'
                WHEN try(decode(value)) IS NULL THEN 'invalid_utf8'
                WHEN NOT json_valid(decode(value))
                     OR regexp_matches(regexp_replace(decode(value), '"(?:[^"\\]|\\.)*"', '', 'g'), '(NaN|Infinity)')
                     THEN 'invalid_json'
                WHEN json_type(decode(value)) = 'NULL' THEN 'json_null' END AS reason
    FROM (SELECT DISTINCT topic, "partition", "offset", "timestamp", value FROM view_messages))
SELECT hour, reason, count(*) AS rejected,
       count(*) / (SELECT count(*) FROM r r2 WHERE r2.hour = r.hour) AS share
FROM r WHERE reason IS NOT NULL GROUP BY hour, reason
