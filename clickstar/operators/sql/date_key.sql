-- The UTC day of each event as a yyyymmdd integer.
WITH t AS (
    SELECT id, CASE WHEN NOT isnan(time_stamp) AND time_stamp / 1000 * 1000000 BETWEEN -62135596800000000 AND 253402300799999999
                    THEN make_timestamp(CAST(trunc(time_stamp / 1000 * 1000000) AS BIGINT)) END AS event_time
    FROM landed_events
)
SELECT id, CAST(year(event_time) * 10000 + month(event_time) * 100 + day(event_time) AS INTEGER) AS date_id FROM t
