-- As handed on by the stream: messages of one listener request within the replay window, once per msg_id.
WITH m AS (
    SELECT *, coalesce(CASE WHEN length(date) = 8 THEN try_strptime(date, '%Y%m%d') END,
                       CASE WHEN length(date) = 10 THEN try_strptime(date, '%Y-%m-%d') END)::DATE AS day
    FROM notifications
),
k AS (
    SELECT * FROM m
    WHERE lower(trim(class)) = 'd1' AND lower(trim(expver)) = '0001' AND lower(trim(stream)) = 'oper'
      AND lower(trim(type)) = 'fc' AND lower(trim(levtype)) = 'sfc' AND day BETWEEN DATE '2024-06-10' AND DATE '2024-06-20'
    QUALIFY row_number() OVER (PARTITION BY msg_id ORDER BY received_at) = 1
)
SELECT msg_id, strftime(day, '%Y-%m-%d') AS date_iso, time, step, param FROM k
