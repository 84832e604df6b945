-- Mean sea-level pressure at time index 70 and at the last index.
WITH clean AS (
    SELECT variable, level_type, level, valid_time, lat, lon, step_h, base_time,
           CASE WHEN isnan(value) THEN NULL ELSE value END AS value, units, ingested_at
    FROM grid_values
    QUALIFY row_number() OVER (
        PARTITION BY variable, level, valid_time, lat, lon
        ORDER BY ingested_at DESC, CASE WHEN isnan(value) THEN NULL ELSE value END DESC NULLS LAST
    ) = 1
),
m AS (SELECT * FROM clean WHERE variable = 'msl'),
times AS (SELECT valid_time, row_number() OVER (ORDER BY valid_time) - 1 AS pos, count(*) OVER () AS n FROM (SELECT DISTINCT valid_time FROM m))
SELECT 70 AS idx, m.valid_time, lat, lon, value FROM m JOIN times USING (valid_time) WHERE pos = 70
UNION ALL
SELECT -1 AS idx, m.valid_time, lat, lon, value FROM m JOIN times USING (valid_time) WHERE pos = n - 1
