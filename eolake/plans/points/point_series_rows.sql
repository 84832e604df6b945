-- Coverages flattened to one row per position.
WITH z AS (
    SELECT coverage_id, location, parameter, t_values, "values", least(len(t_values), len("values")) AS n FROM point_series
),
r AS (SELECT coverage_id, location, parameter, t_values, "values", unnest(range(n)) AS i FROM z)
SELECT coverage_id, CAST(i AS INTEGER) AS i, trim(location) AS location, parameter,
       CAST(CAST(t_values[i + 1] AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) AS time,
       CASE WHEN isnan("values"[i + 1]) THEN NULL ELSE "values"[i + 1] END AS value_k,
       CASE WHEN parameter = 'avg_t' THEN (CASE WHEN isnan("values"[i + 1]) THEN NULL ELSE "values"[i + 1] END) - 273.15 END AS value_c,
       CAST(year(CAST(CAST(t_values[i + 1] AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP)) AS INTEGER) AS year,
       CAST(month(CAST(CAST(t_values[i + 1] AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP)) AS INTEGER) AS month
FROM r
