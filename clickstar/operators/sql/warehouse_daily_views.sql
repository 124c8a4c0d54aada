-- Views, devices and real users per (date_id, store_id) of de-duplicated stored facts.
SELECT date_id, store_id, count(*) AS views, count(DISTINCT device_id) AS devices,
       count(DISTINCT CASE WHEN user_id NOT IN (42, 142593372) THEN user_id END) AS users
FROM (SELECT DISTINCT * FROM warehouse_views)
GROUP BY date_id, store_id
