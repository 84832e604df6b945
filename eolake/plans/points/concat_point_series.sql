-- Temperature series of the two most requested locations, one below the other.
WITH t AS (
    SELECT lower(trim(location)) AS city, t_values, "values", least(len(t_values), len("values")) AS n
    FROM point_series WHERE parameter = 'avg_t'
),
top AS (SELECT city FROM t WHERE city IS NOT NULL GROUP BY city ORDER BY count(*) DESC, city LIMIT 2),
r AS (SELECT city, t_values, "values", unnest(range(n)) AS i FROM t JOIN top USING (city)),
v AS (
    SELECT city, CAST(TRY_CAST(t_values[i + 1] AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) AS time,
           CASE WHEN isnan("values"[i + 1]) THEN NULL ELSE "values"[i + 1] END AS value_k
    FROM r
)
SELECT city, time, value_k, value_k - 273.15 AS value_c,
       CAST(year(time) AS INTEGER) AS year, CAST(month(time) AS INTEGER) AS month
FROM v
