-- One row per stored user: most frequent non-NULL email, ties to the smallest.
WITH per_email AS (
    SELECT user_id, email_address, count(*) AS n FROM warehouse_users GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY user_id
                                 ORDER BY email_address IS NULL, n DESC, encode(email_address)) AS r,
           sum(n) OVER (PARTITION BY user_id) AS stored_rows
    FROM per_email
)
SELECT user_id, email_address, CAST(stored_rows AS BIGINT) AS stored_rows FROM ranked WHERE r = 1
