-- Runs of missing hours between consecutive predicted hours of each named site.
WITH hours AS (
    SELECT DISTINCT p.province, TRY_CAST(replace(p.datetime, 'T', ' ') AS TIMESTAMP) AS ts
    FROM predictions p JOIN sites s ON s.province = p.province
    WHERE regexp_full_match(p.datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}(:[0-9]{2})?')
),
usable AS (SELECT * FROM hours WHERE ts IS NOT NULL),
nexts AS (SELECT province, ts, lead(ts) OVER (PARTITION BY province ORDER BY ts) AS next_ts FROM usable)
SELECT province, ts + INTERVAL 1 HOUR AS gap_start, next_ts - INTERVAL 1 HOUR AS gap_end,
    CAST((epoch(next_ts) - epoch(ts)) / 3600 - 1 AS BIGINT) AS n_missing_hours
FROM nexts
WHERE next_ts IS NOT NULL AND epoch(next_ts) - epoch(ts) > 3600
