-- Observed hourly values at each named site: newest valid archive response at exactly the site's point.
WITH cat AS (SELECT resolution, count(*) AS n_catalog FROM catalog GROUP BY resolution),
p AS (
    SELECT p.*, st.site_ord, st.province, c.n_catalog,
        CASE WHEN p.step_s > 0 THEN
            CASE WHEN p.time_end > p.time_start THEN CAST(ceil((p.time_end - p.time_start) / p.step_s) AS BIGINT) ELSE 0 END
        END AS n
    FROM payloads p JOIN cat c ON c.resolution = p.resolution
    JOIN (SELECT site_ord, province, lat, lon FROM sites) st ON st.lat = p.latitude AND st.lon = p.longitude
    WHERE p.resolution = 'hourly' AND p.dataset = 'archive'
),
valid AS (
    SELECT * FROM p
    WHERE coalesce(len(variables), 0) >= n_catalog AND step_s > 0 AND n > 0
      AND len(list_filter(variables, lambda v:
            (v.floats IS NOT NULL AND len(v.floats) <> n) OR (v.longs IS NOT NULL AND len(v.longs) <> n))) = 0
),
steps AS (SELECT v.*, s.i FROM valid v CROSS JOIN LATERAL (SELECT unnest(range(v.n)) AS i) s),
expanded AS (
    SELECT s.site_ord, s.province, s.fetched_at, s.payload_id,
        make_timestamp((s.time_start + s.i * s.step_s + s.utc_offset_s) * 1000000) AS local_ts,
        c.variable,
        CASE WHEN CAST(s.variables[c.position + 1].floats[s.i + 1] AS VARCHAR) ILIKE '%nan' THEN NULL
             ELSE CAST(s.variables[c.position + 1].floats[s.i + 1] AS DOUBLE) END AS value
    FROM steps s JOIN catalog c ON c.resolution = 'hourly'
    WHERE c.variable IN ('temperature_2m', 'relative_humidity_2m', 'wind_speed_10m', 'precipitation')
),
series AS (
    SELECT site_ord, province, local_ts, variable, value, payload_id FROM (
        SELECT *, row_number() OVER (PARTITION BY site_ord, local_ts, variable
                                     ORDER BY fetched_at DESC, payload_id DESC) AS rk
        FROM expanded)
    WHERE rk = 1
)
SELECT site_ord, province, local_ts, variable, value, payload_id FROM series
