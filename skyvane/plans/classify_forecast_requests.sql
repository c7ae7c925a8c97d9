-- One outcome per distinct lookup, by the fixed precedence, over the same steps as the forecast lookup.
WITH req AS (
    SELECT request_id, received_at, latitude, longitude, date_raw, hour_raw, fields
    FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY received_at) AS k FROM requests)
    WHERE k = 1
),
dflt AS (SELECT lat AS dlat, lon AS dlon FROM sites WHERE site_ord = 0),
coords AS (
    SELECT r.*,
        coalesce(CASE WHEN regexp_full_match(trim(r.latitude), '[+-]?(([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))')
                      THEN TRY_CAST(trim(r.latitude) AS DOUBLE) END, d.dlat) AS lat_p,
        coalesce(CASE WHEN regexp_full_match(trim(r.longitude), '[+-]?(([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))')
                      THEN TRY_CAST(trim(r.longitude) AS DOUBLE) END, d.dlon) AS lon_p,
        translate(r.date_raw, '/.', '--') AS s,
        ltrim(regexp_extract(r.hour_raw, '[0-9]+', 0), '0') AS hdigits,
        regexp_extract(r.hour_raw, '[0-9]+', 0) AS hrun
    FROM req r CROSS JOIN dflt d
),
dates AS (
    SELECT c.*,
        coalesce(
            CASE WHEN regexp_full_match(s, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                 THEN try(make_date(CAST(split_part(s, '-', 1) AS BIGINT), CAST(split_part(s, '-', 2) AS BIGINT), CAST(split_part(s, '-', 3) AS BIGINT))) END,
            CASE WHEN regexp_full_match(s, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
                 THEN try(make_date(CAST(split_part(s, '-', 3) AS BIGINT), CAST(split_part(s, '-', 2) AS BIGINT), CAST(split_part(s, '-', 1) AS BIGINT))) END,
            CASE WHEN regexp_full_match(s, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
                 THEN try(make_date(CAST(split_part(s, '-', 3) AS BIGINT), CAST(split_part(s, '-', 1) AS BIGINT), CAST(split_part(s, '-', 2) AS BIGINT))) END,
            CASE WHEN regexp_full_match(s, '[0-9]{8}')
                 THEN try(make_date(CAST(substr(s, 1, 4) AS BIGINT), CAST(substr(s, 5, 2) AS BIGINT), CAST(substr(s, 7, 2) AS BIGINT))) END
        ) AS tdate,
        CASE WHEN hrun = '' THEN NULL
             WHEN hdigits = '' THEN 0
             WHEN length(hdigits) <= 2 AND CAST(hdigits AS INT) <= 23 THEN CAST(hdigits AS INT) END AS thour
    FROM coords c
),
keyed AS (
    SELECT *,
        isfinite(lat_p) AND isfinite(lon_p) AS finite,
        CASE WHEN tdate IS NOT NULL AND thour IS NOT NULL
             THEN CAST(tdate AS TIMESTAMP) + to_hours(CAST(thour AS BIGINT)) END AS target_ts
    FROM dates
),
dist AS (
    SELECT k.request_id, s.site_ord, s.province,
        2 * 6371 * atan2(sqrt(least(greatest(a, 0), 1)), sqrt(1 - least(greatest(a, 0), 1))) AS km
    FROM keyed k
    JOIN (SELECT *, radians(lat) AS rl FROM sites) s ON TRUE
    CROSS JOIN LATERAL (SELECT
        pow(sin(radians(s.lat - k.lat_p) / 2), 2)
        + cos(radians(k.lat_p)) * cos(radians(s.lat)) * pow(sin(radians(s.lon - k.lon_p) / 2), 2) AS a)
    WHERE k.finite
),
nearest AS (
    SELECT request_id, province, km
    FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY km, site_ord) AS rk FROM dist)
    WHERE rk = 1
),
preds AS (
    SELECT *, CASE WHEN regexp_full_match(datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}(:[0-9]{2})?')
                   THEN TRY_CAST(replace(datetime, 'T', ' ') AS TIMESTAMP) END AS pts
    FROM predictions
),
usable AS (SELECT * FROM preds WHERE pts IS NOT NULL AND province IS NOT NULL),
firsts AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY province, pts ORDER BY source_row) AS rk FROM usable)
    WHERE rk = 1
),
joined AS (
    SELECT k.*, n.province, n.km, f.source_row AS matched,
        f.temperature_2m_Random_Forest AS t_rf, f.temperature_2m_Linear_Regression AS t_lr, f.temperature_2m_GBT AS t_gbt,
        f.relative_humidity_2m_Random_Forest AS h_rf, f.relative_humidity_2m_Linear_Regression AS h_lr, f.relative_humidity_2m_GBT AS h_gbt,
        f.wind_speed_10m_Random_Forest AS w_rf, f.wind_speed_10m_Linear_Regression AS w_lr, f.wind_speed_10m_GBT AS w_gbt,
        f.precipitation_Random_Forest AS p_rf, f.precipitation_Linear_Regression AS p_lr, f.precipitation_GBT AS p_gbt
    FROM keyed k
    LEFT JOIN nearest n ON n.request_id = k.request_id
    LEFT JOIN firsts f ON f.province = n.province AND f.pts = k.target_ts
),
classified AS (
    SELECT *,
        CASE WHEN NOT finite THEN 'invalid_coordinate'
             WHEN date_raw IS NULL OR date_raw = '' OR hour_raw IS NULL THEN 'missing_parameter'
             WHEN tdate IS NULL OR thour IS NULL THEN 'invalid_datetime'
             WHEN NOT EXISTS (SELECT 1 FROM usable) THEN 'not_ready'
             WHEN matched IS NULL THEN 'not_found'
             ELSE 'ok' END AS status
    FROM joined
)
SELECT request_id, status FROM classified
