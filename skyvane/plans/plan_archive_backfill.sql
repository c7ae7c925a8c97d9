-- Ranges of days with published predictions in which some hour has no archive response: every hour is listed and looked up.
WITH rows AS (
    SELECT r.province, try_strptime(replace(r.datetime, 'T', ' '), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M']) AS ts
    FROM run_predictions r
    WHERE r.run_id IN (SELECT run_id FROM training_runs) AND r.province IN (SELECT province FROM sites)
),
published AS (SELECT DISTINCT province, ts FROM rows WHERE ts IS NOT NULL AND date_trunc('hour', ts) = ts),
cat AS (SELECT count(*) AS n_catalog FROM catalog WHERE resolution = 'hourly'),
valid AS (
    SELECT s.province, p.time_start + p.utc_offset_s AS start, p.step_s,
        CAST(ceil((p.time_end - p.time_start) / p.step_s) AS BIGINT) AS n, p.variables
    FROM archive_payloads p JOIN sites s ON s.lat = p.latitude AND s.lon = p.longitude, cat
    WHERE p.dataset = 'archive' AND p.resolution = 'hourly' AND p.step_s > 0 AND p.time_end > p.time_start
      AND coalesce(len(p.variables), 0) >= n_catalog
),
covered AS (
    SELECT DISTINCT province, make_timestamp((start + i * step_s) * 1000000) AS ts
    FROM (
        SELECT province, start, step_s, unnest(range(n)) AS i FROM valid
        WHERE len(list_filter(variables, lambda v:
            (v.floats IS NOT NULL AND len(v.floats) <> n) OR (v.longs IS NOT NULL AND len(v.longs) <> n))) = 0
    )
),
hours AS (
    SELECT d.province, d.day, d.day + to_hours(CAST(h AS INTEGER)) AS ts
    FROM (SELECT DISTINCT province, date_trunc('day', ts)::TIMESTAMP AS day FROM published) d, range(24) AS t(h)
),
days AS (
    SELECT h.province, CAST(h.day AS DATE) AS day, count(p.ts) AS unscored
    FROM hours h ANTI JOIN covered c ON c.province = h.province AND c.ts = h.ts
    LEFT JOIN published p ON p.province = h.province AND p.ts = h.ts
    GROUP BY ALL
),
numbered AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY province ORDER BY day) AS INTEGER) AS island FROM days)
SELECT s.site_ord, s.province, s.lat AS latitude, s.lon AS longitude, CAST(min(day) AS VARCHAR) AS start_date,
    CAST(max(day) AS VARCHAR) AS end_date, CAST(count(*) AS INTEGER) AS n_days, CAST(sum(unscored) AS BIGINT) AS n_unscored
FROM numbered JOIN sites s USING (province)
GROUP BY s.site_ord, s.province, s.lat, s.lon, island
