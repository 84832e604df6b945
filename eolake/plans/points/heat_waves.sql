-- Runs of at least three successive days that are hotter than nine tenths of the location's days.
WITH z AS (
    SELECT lower(trim(location)) AS location, lat, lon, requested_at, coverage_id, t_values, "values", least(len(t_values), len("values")) AS n
    FROM point_series WHERE parameter = 'avg_t'
),
r AS (SELECT *, unnest(range(n)) AS i FROM z),
v AS (
    SELECT location, lat, lon, requested_at, coverage_id, "values"[i + 1] AS k,
           (CAST(t_values[i + 1] AS TIMESTAMPTZ) AT TIME ZONE 'UTC')::DATE AS day
    FROM r
),
d AS (
    SELECT location, lat, lon, day, k FROM v WHERE k IS NOT NULL AND NOT isnan(k)
    QUALIFY row_number() OVER (PARTITION BY location, lat, lon, day ORDER BY requested_at DESC, coverage_id DESC, k DESC) = 1
),
h AS (
    SELECT a.*, a.day - (row_number() OVER (PARTITION BY location, lat, lon ORDER BY day))::INT AS run
    FROM (SELECT *, rank() OVER (PARTITION BY location, lat, lon ORDER BY k) - 1 AS colder,
                 count(*) OVER (PARTITION BY location, lat, lon) AS n FROM d) a
    WHERE colder * 10 >= n * 9
)
SELECT location, lat, lon, min(day) AS first_day, max(day) AS last_day, count(*)::INT AS n_days, avg(k - 273.15) AS mean_c, max(k - 273.15) AS max_c
FROM h GROUP BY location, lat, lon, run HAVING count(*) >= 3
