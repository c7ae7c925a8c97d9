-- Error measures per variable and model over pairs of kept predictions and site observations, both present.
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
),
keyed AS (
    SELECT *, CASE WHEN regexp_full_match(datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}(:[0-9]{2})?')
                   THEN TRY_CAST(replace(datetime, 'T', ' ') AS TIMESTAMP) END AS target_ts
    FROM predictions
),
firsts AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY province, target_ts ORDER BY source_row) AS rk
        FROM keyed WHERE province IS NOT NULL AND target_ts IS NOT NULL)
    WHERE rk = 1
),
preds AS (
    SELECT province, target_ts, 'temperature_2m' AS variable, 'Random_Forest' AS model, CASE WHEN CAST(temperature_2m_Random_Forest AS VARCHAR) ILIKE '%nan' THEN NULL ELSE temperature_2m_Random_Forest END AS predicted FROM firsts
    UNION ALL
    SELECT province, target_ts, 'temperature_2m' AS variable, 'Linear_Regression' AS model, CASE WHEN CAST(temperature_2m_Linear_Regression AS VARCHAR) ILIKE '%nan' THEN NULL ELSE temperature_2m_Linear_Regression END AS predicted FROM firsts
    UNION ALL
    SELECT province, target_ts, 'temperature_2m' AS variable, 'GBT' AS model, CASE WHEN CAST(temperature_2m_GBT AS VARCHAR) ILIKE '%nan' THEN NULL ELSE temperature_2m_GBT END AS predicted FROM firsts
    UNION ALL
    SELECT province, target_ts, 'relative_humidity_2m' AS variable, 'Random_Forest' AS model, CASE WHEN CAST(relative_humidity_2m_Random_Forest AS VARCHAR) ILIKE '%nan' THEN NULL ELSE relative_humidity_2m_Random_Forest END AS predicted FROM firsts
    UNION ALL
    SELECT province, target_ts, 'relative_humidity_2m' AS variable, 'Linear_Regression' AS model, CASE WHEN CAST(relative_humidity_2m_Linear_Regression AS VARCHAR) ILIKE '%nan' THEN NULL ELSE relative_humidity_2m_Linear_Regression END AS predicted FROM firsts
    UNION ALL
    SELECT province, target_ts, 'relative_humidity_2m' AS variable, 'GBT' AS model, CASE WHEN CAST(relative_humidity_2m_GBT AS VARCHAR) ILIKE '%nan' THEN NULL ELSE relative_humidity_2m_GBT END AS predicted FROM firsts
    UNION ALL
    SELECT province, target_ts, 'wind_speed_10m' AS variable, 'Random_Forest' AS model, CASE WHEN CAST(wind_speed_10m_Random_Forest AS VARCHAR) ILIKE '%nan' THEN NULL ELSE wind_speed_10m_Random_Forest END AS predicted FROM firsts
    UNION ALL
    SELECT province, target_ts, 'wind_speed_10m' AS variable, 'Linear_Regression' AS model, CASE WHEN CAST(wind_speed_10m_Linear_Regression AS VARCHAR) ILIKE '%nan' THEN NULL ELSE wind_speed_10m_Linear_Regression END AS predicted FROM firsts
    UNION ALL
    SELECT province, target_ts, 'wind_speed_10m' AS variable, 'GBT' AS model, CASE WHEN CAST(wind_speed_10m_GBT AS VARCHAR) ILIKE '%nan' THEN NULL ELSE wind_speed_10m_GBT END AS predicted FROM firsts
    UNION ALL
    SELECT province, target_ts, 'precipitation' AS variable, 'Random_Forest' AS model, CASE WHEN CAST(precipitation_Random_Forest AS VARCHAR) ILIKE '%nan' THEN NULL ELSE precipitation_Random_Forest END AS predicted FROM firsts
    UNION ALL
    SELECT province, target_ts, 'precipitation' AS variable, 'Linear_Regression' AS model, CASE WHEN CAST(precipitation_Linear_Regression AS VARCHAR) ILIKE '%nan' THEN NULL ELSE precipitation_Linear_Regression END AS predicted FROM firsts
    UNION ALL
    SELECT province, target_ts, 'precipitation' AS variable, 'GBT' AS model, CASE WHEN CAST(precipitation_GBT AS VARCHAR) ILIKE '%nan' THEN NULL ELSE precipitation_GBT END AS predicted FROM firsts
),
pairs AS (
    SELECT p.variable, p.model, p.predicted, o.value AS observed
    FROM preds p JOIN series o ON o.province = p.province AND o.local_ts = p.target_ts AND o.variable = p.variable
    WHERE p.predicted IS NOT NULL AND o.value IS NOT NULL
),
combos AS (SELECT * FROM (VALUES ('temperature_2m', 'Random_Forest'), ('temperature_2m', 'Linear_Regression'), ('temperature_2m', 'GBT'), ('relative_humidity_2m', 'Random_Forest'), ('relative_humidity_2m', 'Linear_Regression'), ('relative_humidity_2m', 'GBT'), ('wind_speed_10m', 'Random_Forest'), ('wind_speed_10m', 'Linear_Regression'), ('wind_speed_10m', 'GBT'), ('precipitation', 'Random_Forest'), ('precipitation', 'Linear_Regression'), ('precipitation', 'GBT')) t(variable, model))
SELECT c.variable, c.model, count(p.predicted) AS n_pairs, avg(abs(p.predicted - p.observed)) AS mae,
    sqrt(avg((p.predicted - p.observed) * (p.predicted - p.observed))) AS rmse, avg(p.predicted - p.observed) AS bias
FROM combos c LEFT JOIN pairs p ON p.variable = c.variable AND p.model = c.model
GROUP BY c.variable, c.model
