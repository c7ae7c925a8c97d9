-- First problem of every stored response, checked against the catalog and its own time axis.
WITH cat AS (SELECT resolution, count(*) AS n_catalog FROM catalog GROUP BY resolution),
p AS (
    SELECT p.*, c.n_catalog,
        CASE WHEN p.step_s > 0 THEN
            CASE WHEN p.time_end > p.time_start THEN CAST(ceil((p.time_end - p.time_start) / p.step_s) AS BIGINT) ELSE 0 END
        END AS series_steps
    FROM payloads p LEFT JOIN cat c ON c.resolution = p.resolution
),
checked AS (
    SELECT *,
        CASE WHEN n_catalog IS NULL THEN 'unknown_resolution'
             WHEN coalesce(len(variables), 0) < n_catalog THEN 'too_few_variables'
             WHEN resolution <> 'current' AND step_s <= 0 THEN 'bad_step'
             WHEN resolution <> 'current' AND len(list_filter(variables, lambda v:
                    (v.floats IS NOT NULL AND len(v.floats) <> series_steps)
                    OR (v.longs IS NOT NULL AND len(v.longs) <> series_steps))) > 0 THEN 'length_mismatch'
        END AS problem
    FROM p
)
SELECT payload_id, resolution, problem IS NULL AS valid, problem,
    CASE WHEN resolution = 'current' THEN 1 ELSE series_steps END AS n_steps,
    CAST(CASE WHEN resolution = 'current'
         THEN len(list_filter(variables, lambda v: v IS NULL OR v.scalar IS NULL))
         ELSE len(list_filter(variables, lambda v: v IS NULL OR (v.floats IS NULL AND v.longs IS NULL))) END AS INTEGER) AS n_absent
FROM checked
