-- Usable (province, local hour) keys with two or more rows, and how many distinct value tuples they carry.
WITH keyed AS (
    SELECT source_row, province,
        CASE WHEN regexp_full_match(datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}(:[0-9]{2})?')
             THEN TRY_CAST(replace(datetime, 'T', ' ') AS TIMESTAMP) END AS target_ts,
        -- One text form per value: -0.0 folds into 0.0 and every NaN reads 'nan'.
        [CAST(temperature_2m_Random_Forest + 0.0 AS VARCHAR), CAST(temperature_2m_Linear_Regression + 0.0 AS VARCHAR),
         CAST(temperature_2m_GBT + 0.0 AS VARCHAR), CAST(relative_humidity_2m_Random_Forest + 0.0 AS VARCHAR),
         CAST(relative_humidity_2m_Linear_Regression + 0.0 AS VARCHAR), CAST(relative_humidity_2m_GBT + 0.0 AS VARCHAR),
         CAST(wind_speed_10m_Random_Forest + 0.0 AS VARCHAR), CAST(wind_speed_10m_Linear_Regression + 0.0 AS VARCHAR),
         CAST(wind_speed_10m_GBT + 0.0 AS VARCHAR), CAST(precipitation_Random_Forest + 0.0 AS VARCHAR),
         CAST(precipitation_Linear_Regression + 0.0 AS VARCHAR), CAST(precipitation_GBT + 0.0 AS VARCHAR)] AS vals
    FROM predictions
),
usable AS (SELECT * FROM keyed WHERE target_ts IS NOT NULL AND province IS NOT NULL)
SELECT province, target_ts, count(*) AS n_rows, min(source_row) AS first_source_row,
    count(DISTINCT vals) AS n_versions
FROM usable GROUP BY province, target_ts
HAVING count(*) >= 2
