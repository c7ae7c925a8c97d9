-- Local-day figures per location from the hourly location series (newest covering response per hour).
WITH cat AS (SELECT resolution, count(*) AS n_catalog FROM catalog GROUP BY resolution),
p AS (
    SELECT p.*, c.n_catalog,
        CASE WHEN p.step_s > 0 THEN
            CASE WHEN p.time_end > p.time_start THEN CAST(ceil((p.time_end - p.time_start) / p.step_s) AS BIGINT) ELSE 0 END
        END AS n
    FROM payloads p JOIN cat c ON c.resolution = p.resolution
    WHERE p.resolution = 'hourly'
),
valid AS (
    SELECT * FROM p
    WHERE coalesce(len(variables), 0) >= n_catalog AND step_s > 0 AND n > 0
      AND len(list_filter(variables, lambda v:
            (v.floats IS NOT NULL AND len(v.floats) <> n) OR (v.longs IS NOT NULL AND len(v.longs) <> n))) = 0
),
steps AS (SELECT v.*, s.i FROM valid v CROSS JOIN LATERAL (SELECT unnest(range(v.n)) AS i) s),
expanded AS (
    SELECT s.latitude, s.longitude, s.fetched_at, s.payload_id,
        make_timestamp((s.time_start + s.i * s.step_s + s.utc_offset_s) * 1000000) AS local_ts,
        c.variable,
        CASE WHEN CAST(s.variables[c.position + 1].floats[s.i + 1] AS VARCHAR) ILIKE '%nan' THEN NULL
             ELSE CAST(s.variables[c.position + 1].floats[s.i + 1] AS DOUBLE) END AS value
    FROM steps s JOIN catalog c ON c.resolution = 'hourly'
    WHERE c.variable IN ('temperature_2m', 'precipitation', 'wind_speed_10m')
),
series AS (
    SELECT latitude, longitude, local_ts, variable, value FROM (
        SELECT *, row_number() OVER (PARTITION BY latitude, longitude, local_ts, variable
                                     ORDER BY fetched_at DESC, payload_id DESC) AS rk
        FROM expanded)
    WHERE rk = 1
)
SELECT latitude, longitude, CAST(local_ts AS DATE) AS day, CAST(count(DISTINCT local_ts) AS INTEGER) AS n_hours,
    max(value) FILTER (WHERE variable = 'temperature_2m') AS temperature_2m_max,
    min(value) FILTER (WHERE variable = 'temperature_2m') AS temperature_2m_min,
    sum(value) FILTER (WHERE variable = 'precipitation') AS precipitation_sum,
    max(value) FILTER (WHERE variable = 'wind_speed_10m') AS wind_speed_10m_max
FROM series
GROUP BY 1, 2, 3
