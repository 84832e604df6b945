-- Readiness of each order from its products' latest statuses.
WITH ev AS (
    SELECT DISTINCT event_id, order_id, product_id, event_time,
           CASE lower(trim(status)) WHEN 'in_progress' THEN 'shipping' WHEN 'completed' THEN 'succeeded' ELSE lower(trim(status)) END AS status
    FROM order_events
),
p AS (SELECT product_id, arg_max(order_id, (event_time, event_id)) AS order_id, arg_max(status, (event_time, event_id)) AS status FROM ev GROUP BY product_id)
SELECT order_id, count(*) AS n_products, count(*) FILTER (WHERE status = 'succeeded') AS n_succeeded,
       count(*) FILTER (WHERE status = 'failed') AS n_failed, count(*) FILTER (WHERE status = 'succeeded') = count(*) AS ready
FROM p GROUP BY order_id
