-- Whether each event happens on a Saturday or Sunday in UTC.
WITH t AS (
    SELECT id, CASE WHEN NOT isnan(time_stamp) AND time_stamp / 1000 * 1000000 BETWEEN -62135596800000000 AND 253402300799999999
                    THEN make_timestamp(CAST(trunc(time_stamp / 1000 * 1000000) AS BIGINT)) END AS event_time
    FROM landed_events
)
SELECT id, dayofweek(event_time) IN (0, 6) AS is_weekend FROM t
