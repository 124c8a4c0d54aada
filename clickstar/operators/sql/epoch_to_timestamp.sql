-- Epoch-millisecond doubles as timestamps truncated to whole microseconds.
SELECT id, time_stamp,
       CASE WHEN NOT isnan(time_stamp) AND time_stamp / 1000 * 1000000 BETWEEN -62135596800000000 AND 253402300799999999
            THEN make_timestamp(CAST(trunc(time_stamp / 1000 * 1000000) AS BIGINT)) END AS event_time
FROM landed_events
