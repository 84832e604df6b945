-- Monthly mean temperature in Celsius per location.
WITH z AS (
    SELECT lower(trim(location)) AS location, t_values, "values", least(len(t_values), len("values")) AS n
    FROM point_series WHERE parameter = 'avg_t'
),
r AS (SELECT location, t_values, "values", unnest(range(n)) AS i FROM z),
v AS (
    SELECT location, CAST(month(CAST(CAST(t_values[i + 1] AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP)) AS INTEGER) AS month,
           "values"[i + 1] AS k
    FROM r
)
SELECT location, month, avg(k - 273.15) AS mean_c, count(*) AS n FROM v
WHERE k IS NOT NULL AND NOT isnan(k) GROUP BY location, month
