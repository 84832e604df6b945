-- Field lookup by free names: substring hits, an exact hit winning alone.
WITH d AS (SELECT DISTINCT variable, level_type, units FROM grid_values),
q AS (SELECT unnest(['T', '10', 'tp', 'cc']) AS query),
hits AS (
    SELECT q.query, d.*, lower(d.variable) = lower(q.query) AS exact
    FROM q JOIN d ON contains(lower(d.variable), lower(q.query))
)
SELECT query, variable, level_type, units, exact FROM hits h
WHERE exact OR NOT EXISTS (SELECT 1 FROM hits x WHERE x.query = h.query AND x.exact)
