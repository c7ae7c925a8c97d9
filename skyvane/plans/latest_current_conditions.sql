-- Newest current-conditions response per location (latest time_start, then fetched_at, then id) and its scalars.
WITH cat AS (SELECT count(*) AS n_catalog FROM catalog WHERE resolution = 'current'),
pos AS (
    SELECT max(position) FILTER (WHERE variable = 'temperature_2m') AS p_t,
           max(position) FILTER (WHERE variable = 'relative_humidity_2m') AS p_h,
           max(position) FILTER (WHERE variable = 'weather_code') AS p_c,
           max(position) FILTER (WHERE variable = 'wind_speed_10m') AS p_w
    FROM catalog WHERE resolution = 'current'
),
ranked AS (
    SELECT p.*, row_number() OVER (PARTITION BY p.latitude, p.longitude
                                   ORDER BY p.time_start DESC, p.fetched_at DESC, p.payload_id DESC) AS rk
    FROM payloads p CROSS JOIN cat
    WHERE p.resolution = 'current' AND len(p.variables) >= cat.n_catalog
)
SELECT r.latitude, r.longitude, r.payload_id, make_timestamp((r.time_start + r.utc_offset_s) * 1000000) AS local_ts,
    CASE WHEN CAST(r.variables[pos.p_t + 1].scalar AS VARCHAR) ILIKE '%nan' THEN NULL ELSE CAST(r.variables[pos.p_t + 1].scalar AS DOUBLE) END AS temperature_2m,
    CASE WHEN CAST(r.variables[pos.p_h + 1].scalar AS VARCHAR) ILIKE '%nan' THEN NULL ELSE CAST(r.variables[pos.p_h + 1].scalar AS DOUBLE) END AS relative_humidity_2m,
    CASE WHEN CAST(r.variables[pos.p_c + 1].scalar AS VARCHAR) ILIKE '%nan' THEN NULL ELSE CAST(r.variables[pos.p_c + 1].scalar AS DOUBLE) END AS weather_code,
    CASE WHEN CAST(r.variables[pos.p_w + 1].scalar AS VARCHAR) ILIKE '%nan' THEN NULL ELSE CAST(r.variables[pos.p_w + 1].scalar AS DOUBLE) END AS wind_speed_10m
FROM ranked r CROSS JOIN pos
WHERE r.rk = 1
