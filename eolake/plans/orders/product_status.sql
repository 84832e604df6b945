-- Latest normalised status per product.
WITH ev AS (
    SELECT DISTINCT event_id, order_id, product_id, event_time,
           CASE lower(trim(status)) WHEN 'in_progress' THEN 'shipping' WHEN 'completed' THEN 'succeeded' ELSE lower(trim(status)) END AS status
    FROM order_events
)
SELECT product_id, arg_max(order_id, (event_time, event_id)) AS order_id, arg_max(status, (event_time, event_id)) AS status,
       max(event_time) AS last_time, count(DISTINCT event_id) AS n_events
FROM ev GROUP BY product_id
