-- Kept prediction rows with the twelve flat columns regrouped as variable, then model.
WITH keyed AS (
    SELECT *, CASE WHEN regexp_full_match(datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}(:[0-9]{2})?')
                   THEN TRY_CAST(replace(datetime, 'T', ' ') AS TIMESTAMP) END AS target_ts
    FROM predictions
),
firsts AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY province, target_ts ORDER BY source_row) AS rk
        FROM keyed WHERE province IS NOT NULL AND target_ts IS NOT NULL)
    WHERE rk = 1
)
SELECT province, target_ts,
    struct_pack(Random_Forest := CASE WHEN CAST(temperature_2m_Random_Forest AS VARCHAR) ILIKE '%nan' THEN NULL ELSE temperature_2m_Random_Forest END, Linear_Regression := CASE WHEN CAST(temperature_2m_Linear_Regression AS VARCHAR) ILIKE '%nan' THEN NULL ELSE temperature_2m_Linear_Regression END, GBT := CASE WHEN CAST(temperature_2m_GBT AS VARCHAR) ILIKE '%nan' THEN NULL ELSE temperature_2m_GBT END) AS temperature_2m,
    struct_pack(Random_Forest := CASE WHEN CAST(relative_humidity_2m_Random_Forest AS VARCHAR) ILIKE '%nan' THEN NULL ELSE relative_humidity_2m_Random_Forest END, Linear_Regression := CASE WHEN CAST(relative_humidity_2m_Linear_Regression AS VARCHAR) ILIKE '%nan' THEN NULL ELSE relative_humidity_2m_Linear_Regression END, GBT := CASE WHEN CAST(relative_humidity_2m_GBT AS VARCHAR) ILIKE '%nan' THEN NULL ELSE relative_humidity_2m_GBT END) AS relative_humidity_2m,
    struct_pack(Random_Forest := CASE WHEN CAST(wind_speed_10m_Random_Forest AS VARCHAR) ILIKE '%nan' THEN NULL ELSE wind_speed_10m_Random_Forest END, Linear_Regression := CASE WHEN CAST(wind_speed_10m_Linear_Regression AS VARCHAR) ILIKE '%nan' THEN NULL ELSE wind_speed_10m_Linear_Regression END, GBT := CASE WHEN CAST(wind_speed_10m_GBT AS VARCHAR) ILIKE '%nan' THEN NULL ELSE wind_speed_10m_GBT END) AS wind_speed_10m,
    struct_pack(Random_Forest := CASE WHEN CAST(precipitation_Random_Forest AS VARCHAR) ILIKE '%nan' THEN NULL ELSE precipitation_Random_Forest END, Linear_Regression := CASE WHEN CAST(precipitation_Linear_Regression AS VARCHAR) ILIKE '%nan' THEN NULL ELSE precipitation_Linear_Regression END, GBT := CASE WHEN CAST(precipitation_GBT AS VARCHAR) ILIKE '%nan' THEN NULL ELSE precipitation_GBT END) AS precipitation
FROM firsts
