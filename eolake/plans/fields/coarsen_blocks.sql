-- 2 m temperature block mean and max on 2 x 2 blocks, partial edge blocks trimmed.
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
cells AS (
    SELECT t.valid_time, t.value, iy.lat, ix.lon, iy // 2 AS "by", ix // 2 AS bx
    FROM t JOIN iy USING (lat) JOIN ix USING (lon)
    WHERE iy < (ny // 2) * 2 AND ix < (nx // 2) * 2
),
by_c AS (SELECT iy // 2 AS "by", avg(lat) AS lat FROM iy WHERE iy < (ny // 2) * 2 GROUP BY 1),
bx_c AS (SELECT ix // 2 AS bx, avg(lon) AS lon FROM ix WHERE ix < (nx // 2) * 2 GROUP BY 1),
agg AS (
    SELECT 'mean' AS method, valid_time, "by", bx, avg(value) AS value FROM cells GROUP BY ALL
    UNION ALL
    SELECT 'max' AS method, valid_time, "by", bx, max(value) AS value FROM cells GROUP BY ALL
)
SELECT method, valid_time, CAST(agg."by" AS INTEGER) AS "by", CAST(agg.bx AS INTEGER) AS bx, by_c.lat, bx_c.lon, value
FROM agg JOIN by_c USING ("by") JOIN bx_c USING (bx)
