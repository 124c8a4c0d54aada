-- One row per record position of the local topic export (record time as UTC wall-clock time).
SELECT DISTINCT key, value, topic, "partition", "offset", "timestamp" AT TIME ZONE 'UTC' AS "timestamp", "timestampType"
FROM view_messages
