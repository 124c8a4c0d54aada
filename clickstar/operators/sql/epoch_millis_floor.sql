-- Event time as epoch milliseconds floored to the whole second.
WITH t AS (
    SELECT id, CASE WHEN NOT isnan(time_stamp) AND time_stamp / 1000 * 1000000 BETWEEN -62135596800000000 AND 253402300799999999
                    THEN CAST(trunc(time_stamp / 1000 * 1000000) AS BIGINT) END AS micros
    FROM landed_events
)
SELECT id, CAST(floor(micros / 1000000) AS BIGINT) * 1000 AS time_stamp_ms FROM t
