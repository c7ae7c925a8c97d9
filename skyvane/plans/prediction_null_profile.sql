-- Nulls and NaNs per prediction column and month of the local hour, over every readable row (no de-duplication).
WITH readable AS (
    SELECT *, CAST(date_trunc('month', TRY_CAST(replace(datetime, 'T', ' ') AS TIMESTAMP)) AS DATE) AS month
    FROM predictions
    WHERE regexp_full_match(datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}(:[0-9]{2})?')
      AND TRY_CAST(replace(datetime, 'T', ' ') AS TIMESTAMP) IS NOT NULL
)
SELECT month, 'temperature_2m_Random_Forest' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE temperature_2m_Random_Forest IS NULL) AS n_null,
    count(*) FILTER (WHERE CAST(temperature_2m_Random_Forest AS VARCHAR) ILIKE '%nan') AS n_nan
FROM readable GROUP BY month
UNION ALL
SELECT month, 'temperature_2m_Linear_Regression' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE temperature_2m_Linear_Regression IS NULL) AS n_null,
    count(*) FILTER (WHERE CAST(temperature_2m_Linear_Regression AS VARCHAR) ILIKE '%nan') AS n_nan
FROM readable GROUP BY month
UNION ALL
SELECT month, 'temperature_2m_GBT' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE temperature_2m_GBT IS NULL) AS n_null,
    count(*) FILTER (WHERE CAST(temperature_2m_GBT AS VARCHAR) ILIKE '%nan') AS n_nan
FROM readable GROUP BY month
UNION ALL
SELECT month, 'relative_humidity_2m_Random_Forest' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE relative_humidity_2m_Random_Forest IS NULL) AS n_null,
    count(*) FILTER (WHERE CAST(relative_humidity_2m_Random_Forest AS VARCHAR) ILIKE '%nan') AS n_nan
FROM readable GROUP BY month
UNION ALL
SELECT month, 'relative_humidity_2m_Linear_Regression' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE relative_humidity_2m_Linear_Regression IS NULL) AS n_null,
    count(*) FILTER (WHERE CAST(relative_humidity_2m_Linear_Regression AS VARCHAR) ILIKE '%nan') AS n_nan
FROM readable GROUP BY month
UNION ALL
SELECT month, 'relative_humidity_2m_GBT' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE relative_humidity_2m_GBT IS NULL) AS n_null,
    count(*) FILTER (WHERE CAST(relative_humidity_2m_GBT AS VARCHAR) ILIKE '%nan') AS n_nan
FROM readable GROUP BY month
UNION ALL
SELECT month, 'wind_speed_10m_Random_Forest' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE wind_speed_10m_Random_Forest IS NULL) AS n_null,
    count(*) FILTER (WHERE CAST(wind_speed_10m_Random_Forest AS VARCHAR) ILIKE '%nan') AS n_nan
FROM readable GROUP BY month
UNION ALL
SELECT month, 'wind_speed_10m_Linear_Regression' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE wind_speed_10m_Linear_Regression IS NULL) AS n_null,
    count(*) FILTER (WHERE CAST(wind_speed_10m_Linear_Regression AS VARCHAR) ILIKE '%nan') AS n_nan
FROM readable GROUP BY month
UNION ALL
SELECT month, 'wind_speed_10m_GBT' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE wind_speed_10m_GBT IS NULL) AS n_null,
    count(*) FILTER (WHERE CAST(wind_speed_10m_GBT AS VARCHAR) ILIKE '%nan') AS n_nan
FROM readable GROUP BY month
UNION ALL
SELECT month, 'precipitation_Random_Forest' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE precipitation_Random_Forest IS NULL) AS n_null,
    count(*) FILTER (WHERE CAST(precipitation_Random_Forest AS VARCHAR) ILIKE '%nan') AS n_nan
FROM readable GROUP BY month
UNION ALL
SELECT month, 'precipitation_Linear_Regression' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE precipitation_Linear_Regression IS NULL) AS n_null,
    count(*) FILTER (WHERE CAST(precipitation_Linear_Regression AS VARCHAR) ILIKE '%nan') AS n_nan
FROM readable GROUP BY month
UNION ALL
SELECT month, 'precipitation_GBT' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE precipitation_GBT IS NULL) AS n_null,
    count(*) FILTER (WHERE CAST(precipitation_GBT AS VARCHAR) ILIKE '%nan') AS n_nan
FROM readable GROUP BY month
