-- Stored responses per dataset, resolution and first problem found ('ok' when valid).
WITH cat AS (SELECT resolution, count(*) AS n_catalog FROM catalog GROUP BY resolution),
p AS (
    SELECT p.*, c.n_catalog,
        CASE WHEN p.step_s > 0 THEN
            CASE WHEN p.time_end > p.time_start THEN CAST(ceil((p.time_end - p.time_start) / p.step_s) AS BIGINT) ELSE 0 END
        END AS series_steps
    FROM payloads p LEFT JOIN cat c ON c.resolution = p.resolution
)
SELECT dataset, resolution,
    CASE WHEN n_catalog IS NULL THEN 'unknown_resolution'
         WHEN coalesce(len(variables), 0) < n_catalog THEN 'too_few_variables'
         WHEN resolution <> 'current' AND step_s <= 0 THEN 'bad_step'
         WHEN resolution <> 'current' AND len(list_filter(variables, lambda v:
                (v.floats IS NOT NULL AND len(v.floats) <> series_steps)
                OR (v.longs IS NOT NULL AND len(v.longs) <> series_steps))) > 0 THEN 'length_mismatch'
         ELSE 'ok' END AS problem,
    count(*) AS n_payloads
FROM p GROUP BY 1, 2, 3
