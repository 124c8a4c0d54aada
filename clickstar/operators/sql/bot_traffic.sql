-- Daily views, bot views, bot share and bot devices of clean views.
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
SELECT CAST(event_time AS DATE) AS event_date, count(*) AS views,
       count(*) FILTER (WHERE contains(lower(user_agent), 'bot')) AS bot_views,
       count(*) FILTER (WHERE contains(lower(user_agent), 'bot')) / count(*) AS bot_share,
       count(DISTINCT CASE WHEN contains(lower(user_agent), 'bot') THEN device_id END) AS bot_devices
FROM clean WHERE event_time IS NOT NULL GROUP BY 1
