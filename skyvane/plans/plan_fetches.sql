-- Fetch specifications needed by valid requests with finite points and no response fetched in the hour before.
WITH req AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY received_at) AS k FROM weather_requests)
    WHERE k = 1
),
dflt AS (SELECT lat AS dlat, lon AS dlon FROM sites WHERE site_ord = 0),
cat AS (
    SELECT resolution, count(*) AS n_catalog, list(variable ORDER BY position) AS all_vars
    FROM catalog GROUP BY resolution
),
planned AS (
    SELECT r.request_id, r.received_at,
        coalesce(r.api_type, 'forecast') AS api_type,
        CASE WHEN r.api_type IN ('forecast', 'archive', 'air_quality') THEN r.api_type ELSE 'forecast' END AS dataset,
        coalesce(r.resolution, 'hourly') AS resolution,
        coalesce(CASE WHEN regexp_full_match(trim(r.latitude), '[+-]?(([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))')
                      THEN TRY_CAST(trim(r.latitude) AS DOUBLE) END, d.dlat) AS latitude,
        coalesce(CASE WHEN regexp_full_match(trim(r.longitude), '[+-]?(([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))')
                      THEN TRY_CAST(trim(r.longitude) AS DOUBLE) END, d.dlon) AS longitude,
        CASE WHEN coalesce(r.start_date, '') <> '' AND coalesce(r.end_date, '') <> '' THEN r.start_date END AS start_date,
        CASE WHEN coalesce(r.start_date, '') <> '' AND coalesce(r.end_date, '') <> '' THEN r.end_date END AS end_date,
        CASE WHEN regexp_full_match(trim(r.forecast_days), '[+-]?[0-9]+') THEN TRY_CAST(trim(r.forecast_days) AS INTEGER) END AS forecast_days,
        CASE WHEN regexp_full_match(trim(r.past_days), '[+-]?[0-9]+') THEN TRY_CAST(trim(r.past_days) AS INTEGER) END AS past_days,
        (coalesce(r.forecast_days, '') <> '' AND NOT coalesce(regexp_full_match(trim(r.forecast_days), '[+-]?[0-9]+')
                                                            AND TRY_CAST(trim(r.forecast_days) AS INTEGER) IS NOT NULL, FALSE))
        OR (coalesce(r.past_days, '') <> '' AND NOT coalesce(regexp_full_match(trim(r.past_days), '[+-]?[0-9]+')
                                                          AND TRY_CAST(trim(r.past_days) AS INTEGER) IS NOT NULL, FALSE)) AS bad_parameter,
        r.fields
    FROM req r CROSS JOIN dflt d
),
needing AS (
    SELECT q.* FROM planned q
    WHERE q.resolution IN (SELECT resolution FROM cat) AND NOT q.bad_parameter
      AND isfinite(q.latitude) AND isfinite(q.longitude)
      AND NOT EXISTS (
        SELECT 1 FROM payloads p
        WHERE p.dataset IS NOT DISTINCT FROM q.dataset AND p.latitude IS NOT DISTINCT FROM q.latitude
          AND p.longitude IS NOT DISTINCT FROM q.longitude AND p.resolution IS NOT DISTINCT FROM q.resolution
          AND p.start_date IS NOT DISTINCT FROM q.start_date AND p.end_date IS NOT DISTINCT FROM q.end_date
          AND p.forecast_days IS NOT DISTINCT FROM q.forecast_days AND p.past_days IS NOT DISTINCT FROM q.past_days
          AND epoch_us(q.received_at) - epoch_us(p.fetched_at) >= 0
          AND epoch_us(q.received_at) - epoch_us(p.fetched_at) < CAST(3600 AS BIGINT) * 1000000)
)
SELECT dataset, latitude, longitude, resolution, start_date, end_date, forecast_days, past_days,
    count(*) AS n_requests, min(received_at) AS first_needed_at
FROM needing
GROUP BY dataset, latitude, longitude, resolution, start_date, end_date, forecast_days, past_days
