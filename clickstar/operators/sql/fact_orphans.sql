-- Stored fact keys without a stored user or device row.
SELECT 'user' AS dimension, user_id AS key_value, count(*) AS fact_rows
FROM warehouse_views WHERE user_id NOT IN (SELECT user_id FROM warehouse_users)
GROUP BY user_id
UNION ALL
SELECT 'device', device_id, count(*)
FROM warehouse_views WHERE device_id NOT IN (SELECT device_id FROM warehouse_devices)
GROUP BY device_id
