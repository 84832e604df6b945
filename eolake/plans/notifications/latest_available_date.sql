-- Dates announced within 14 days before 2024-07-20 12:00, latest flagged.
WITH d AS (
    SELECT msg_id, CASE WHEN length(date) = 8 THEN try_strptime(date, '%Y%m%d') END AS day_at FROM notifications
),
k AS (
    SELECT CAST(day_at AS DATE) AS date, count(DISTINCT msg_id) AS n_messages FROM d
    WHERE day_at >= TIMESTAMP '2024-07-20 12:00:00' - INTERVAL 14 DAY AND day_at <= TIMESTAMP '2024-07-20 12:00:00'
    GROUP BY 1
)
SELECT date, n_messages, date = (SELECT max(date) FROM k) AS is_latest FROM k
