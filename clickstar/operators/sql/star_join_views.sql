-- Stored facts with the attributes of the compacted user and device dimensions.
WITH users AS (
    SELECT user_id, email_address FROM (
        SELECT user_id, email_address,
               row_number() OVER (PARTITION BY user_id ORDER BY email_address IS NULL, n DESC, encode(email_address)) AS r
        FROM (SELECT user_id, email_address, count(*) AS n FROM warehouse_users GROUP BY ALL)) WHERE r = 1
), devices AS (
    SELECT device_id, raw_device_id, resolution, user_agent FROM (
        SELECT *, row_number() OVER (PARTITION BY device_id
                                     ORDER BY n DESC, encode(raw_device_id) NULLS FIRST, encode(resolution) NULLS FIRST,
                                              encode(user_agent) NULLS FIRST, encode(os) NULLS FIRST,
                                              encode(device_model) NULLS FIRST, encode(device_type) NULLS FIRST) AS r
        FROM (SELECT device_id, raw_device_id, resolution, user_agent, os, device_model, device_type, count(*) AS n
              FROM warehouse_devices GROUP BY ALL)) WHERE r = 1
)
SELECT f.view_id, f.date_id, f.time_stamp, f.product_id, f.store_id, f.user_id, u.email_address,
       f.device_id, d.raw_device_id, d.resolution, d.user_agent
FROM warehouse_views f
LEFT JOIN users u ON f.user_id = u.user_id
LEFT JOIN devices d ON f.device_id = d.device_id
