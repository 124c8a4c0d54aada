-- One row per stored device from its most frequent full row, ties to the smallest attributes.
WITH per_row AS (
    SELECT device_id, raw_device_id, resolution, user_agent, os, device_model, device_type, count(*) AS n
    FROM warehouse_devices GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY device_id
                                 ORDER BY n DESC, encode(raw_device_id) NULLS FIRST,
                                          encode(resolution) NULLS FIRST, encode(user_agent) NULLS FIRST,
                                          encode(os) NULLS FIRST, encode(device_model) NULLS FIRST,
                                          encode(device_type) NULLS FIRST) AS r,
           sum(n) OVER (PARTITION BY device_id) AS stored_rows
    FROM per_row
)
SELECT device_id, raw_device_id, resolution, user_agent, os, device_model, device_type,
       CAST(stored_rows AS BIGINT) AS stored_rows
FROM ranked WHERE r = 1
