-- Mean of 2 m temperature times its mirror image on both axes, per time.
WITH clean AS (
    SELECT variable, level_type, level, valid_time, lat, lon, step_h, base_time,
           CASE WHEN isnan(value) THEN NULL ELSE value END AS value, units, ingested_at
    FROM grid_values
    QUALIFY row_number() OVER (
        PARTITION BY variable, level, valid_time, lat, lon
        ORDER BY ingested_at DESC, CASE WHEN isnan(value) THEN NULL ELSE value END DESC NULLS LAST
    ) = 1
),
t AS (SELECT * FROM clean WHERE variable = '2t'),
iy AS (SELECT lat, row_number() OVER (ORDER BY lat) - 1 AS iy, count(*) OVER () AS ny FROM (SELECT DISTINCT lat FROM t)),
ix AS (SELECT lon, row_number() OVER (ORDER BY lon) - 1 AS ix, count(*) OVER () AS nx FROM (SELECT DISTINCT lon FROM t)),
c AS (SELECT valid_time, iy, ix, ny, nx, value FROM t JOIN iy USING (lat) JOIN ix USING (lon) WHERE value IS NOT NULL)
SELECT a.valid_time, avg(a.value * b.value) AS mean_product, count(*) AS n_pairs
FROM c a JOIN c b ON a.valid_time = b.valid_time AND b.iy = a.ny - 1 - a.iy AND b.ix = a.nx - 1 - a.ix
GROUP BY a.valid_time
