-- As found by the stream: sessions (gaps of at most 300 s) closed by silence that end in a non-terminal status.
WITH ev AS (
    SELECT DISTINCT event_id, order_id, product_id, event_time,
           CASE lower(trim(status)) WHEN 'in_progress' THEN 'shipping' WHEN 'completed' THEN 'succeeded' ELSE lower(trim(status)) END AS status
    FROM order_events
),
e AS (SELECT * FROM ev QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY event_time) = 1),
g AS (
    SELECT *, CASE WHEN lag(event_time) OVER w IS NULL OR epoch(event_time) - epoch(lag(event_time) OVER w) > 300 THEN 1 ELSE 0 END AS new
    FROM e WINDOW w AS (PARTITION BY product_id ORDER BY event_time, event_id)
),
s AS (SELECT *, sum(new) OVER (PARTITION BY product_id ORDER BY event_time, event_id ROWS UNBOUNDED PRECEDING) AS sid FROM g),
x AS (
    SELECT product_id, sid, min(event_time) AS session_start, max(event_time) AS last_time,
           arg_max(status, (event_time, event_id)) AS status, arg_max(order_id, (event_time, event_id)) AS order_id
    FROM s GROUP BY product_id, sid
)
SELECT product_id, order_id, session_start, last_time, status FROM x
WHERE epoch((SELECT max(event_time) FROM ev)) - epoch(last_time) >= 300 AND status NOT IN ('succeeded', 'failed')
