-- Current-conditions responses with enough variables: one row per catalog variable at the local observation time.
WITH cat AS (SELECT count(*) AS n_catalog FROM catalog WHERE resolution = 'current'),
p AS (
    SELECT p.* FROM payloads p CROSS JOIN cat
    WHERE p.resolution = 'current' AND coalesce(len(p.variables), 0) >= cat.n_catalog
)
SELECT p.payload_id, make_timestamp((p.time_start + p.utc_offset_s) * 1000000) AS local_ts, c.variable,
    CASE WHEN CAST(p.variables[c.position + 1].scalar AS VARCHAR) ILIKE '%nan' THEN NULL
         ELSE CAST(p.variables[c.position + 1].scalar AS DOUBLE) END AS value
FROM p JOIN catalog c ON c.resolution = 'current'
