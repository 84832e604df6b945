-- Completeness of the steps 0, 6, ... 96 of each forecast run and parameter, over all messages of the request.
WITH m AS (
    SELECT DISTINCT msg_id, param, received_at, time, try_cast(trim(step) AS INT) AS step,
           coalesce(CASE WHEN length(date) = 8 THEN try_strptime(date, '%Y%m%d') END,
                    CASE WHEN length(date) = 10 THEN try_strptime(date, '%Y-%m-%d') END) AS day
    FROM notifications
    WHERE lower(trim(class)) = 'd1' AND lower(trim(expver)) = '0001' AND lower(trim(stream)) = 'oper'
      AND lower(trim(type)) = 'fc' AND lower(trim(levtype)) = 'sfc'
),
r AS (
    SELECT day + to_hours(left(time, 2)::INT) + to_minutes(right(time, 2)::INT) AS run_time, param, step, received_at
    FROM m WHERE day IS NOT NULL AND regexp_full_match(time, '([01][0-9]|2[0-3])[0-5][0-9]')
),
runs AS (SELECT DISTINCT run_time, param FROM r),
expected AS (SELECT unnest(range(0, 97, 6))::INT AS step),
s AS (
    SELECT runs.run_time, runs.param, e.step, min(r.received_at) AS seen
    FROM runs CROSS JOIN expected e
    LEFT JOIN r ON r.run_time = runs.run_time AND r.param IS NOT DISTINCT FROM runs.param AND r.step = e.step
    GROUP BY ALL
)
SELECT run_time, param,
       count(seen)::INT AS n_steps,
       coalesce(list(step ORDER BY step) FILTER (seen IS NULL), []) AS missing_steps,
       (CASE WHEN count(seen) = 17 THEN 96 WHEN min(step) FILTER (seen IS NULL) > 0 THEN min(step) FILTER (seen IS NULL) - 6 END)::INT
           AS ready_until,
       CASE WHEN count(seen) = 17 THEN max(seen) END AS complete_at
FROM s GROUP BY run_time, param
