-- Per kept prediction row: the mean of the non-null model values for each variable.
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
    list_avg(list_filter([CASE WHEN CAST(temperature_2m_Random_Forest AS VARCHAR) ILIKE '%nan' THEN NULL ELSE temperature_2m_Random_Forest END, CASE WHEN CAST(temperature_2m_Linear_Regression AS VARCHAR) ILIKE '%nan' THEN NULL ELSE temperature_2m_Linear_Regression END, CASE WHEN CAST(temperature_2m_GBT AS VARCHAR) ILIKE '%nan' THEN NULL ELSE temperature_2m_GBT END], lambda x: x IS NOT NULL)) AS temperature_2m,
    list_avg(list_filter([CASE WHEN CAST(relative_humidity_2m_Random_Forest AS VARCHAR) ILIKE '%nan' THEN NULL ELSE relative_humidity_2m_Random_Forest END, CASE WHEN CAST(relative_humidity_2m_Linear_Regression AS VARCHAR) ILIKE '%nan' THEN NULL ELSE relative_humidity_2m_Linear_Regression END, CASE WHEN CAST(relative_humidity_2m_GBT AS VARCHAR) ILIKE '%nan' THEN NULL ELSE relative_humidity_2m_GBT END], lambda x: x IS NOT NULL)) AS relative_humidity_2m,
    list_avg(list_filter([CASE WHEN CAST(wind_speed_10m_Random_Forest AS VARCHAR) ILIKE '%nan' THEN NULL ELSE wind_speed_10m_Random_Forest END, CASE WHEN CAST(wind_speed_10m_Linear_Regression AS VARCHAR) ILIKE '%nan' THEN NULL ELSE wind_speed_10m_Linear_Regression END, CASE WHEN CAST(wind_speed_10m_GBT AS VARCHAR) ILIKE '%nan' THEN NULL ELSE wind_speed_10m_GBT END], lambda x: x IS NOT NULL)) AS wind_speed_10m,
    list_avg(list_filter([CASE WHEN CAST(precipitation_Random_Forest AS VARCHAR) ILIKE '%nan' THEN NULL ELSE precipitation_Random_Forest END, CASE WHEN CAST(precipitation_Linear_Regression AS VARCHAR) ILIKE '%nan' THEN NULL ELSE precipitation_Linear_Regression END, CASE WHEN CAST(precipitation_GBT AS VARCHAR) ILIKE '%nan' THEN NULL ELSE precipitation_GBT END], lambda x: x IS NOT NULL)) AS precipitation,
    CAST(least(len(list_filter([CASE WHEN CAST(temperature_2m_Random_Forest AS VARCHAR) ILIKE '%nan' THEN NULL ELSE temperature_2m_Random_Forest END, CASE WHEN CAST(temperature_2m_Linear_Regression AS VARCHAR) ILIKE '%nan' THEN NULL ELSE temperature_2m_Linear_Regression END, CASE WHEN CAST(temperature_2m_GBT AS VARCHAR) ILIKE '%nan' THEN NULL ELSE temperature_2m_GBT END], lambda x: x IS NOT NULL)), len(list_filter([CASE WHEN CAST(relative_humidity_2m_Random_Forest AS VARCHAR) ILIKE '%nan' THEN NULL ELSE relative_humidity_2m_Random_Forest END, CASE WHEN CAST(relative_humidity_2m_Linear_Regression AS VARCHAR) ILIKE '%nan' THEN NULL ELSE relative_humidity_2m_Linear_Regression END, CASE WHEN CAST(relative_humidity_2m_GBT AS VARCHAR) ILIKE '%nan' THEN NULL ELSE relative_humidity_2m_GBT END], lambda x: x IS NOT NULL)), len(list_filter([CASE WHEN CAST(wind_speed_10m_Random_Forest AS VARCHAR) ILIKE '%nan' THEN NULL ELSE wind_speed_10m_Random_Forest END, CASE WHEN CAST(wind_speed_10m_Linear_Regression AS VARCHAR) ILIKE '%nan' THEN NULL ELSE wind_speed_10m_Linear_Regression END, CASE WHEN CAST(wind_speed_10m_GBT AS VARCHAR) ILIKE '%nan' THEN NULL ELSE wind_speed_10m_GBT END], lambda x: x IS NOT NULL)), len(list_filter([CASE WHEN CAST(precipitation_Random_Forest AS VARCHAR) ILIKE '%nan' THEN NULL ELSE precipitation_Random_Forest END, CASE WHEN CAST(precipitation_Linear_Regression AS VARCHAR) ILIKE '%nan' THEN NULL ELSE precipitation_Linear_Regression END, CASE WHEN CAST(precipitation_GBT AS VARCHAR) ILIKE '%nan' THEN NULL ELSE precipitation_GBT END], lambda x: x IS NOT NULL))) AS INTEGER) AS n_models_min
FROM firsts
