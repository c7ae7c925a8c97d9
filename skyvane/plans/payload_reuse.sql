-- Requests answered (or found malformed) per chosen response, with the first and last arrival.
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
checked AS (
    SELECT p.*, c.n_catalog,
        CASE WHEN c.n_catalog IS NULL THEN 'unknown_resolution'
             WHEN coalesce(len(p.variables), 0) < c.n_catalog THEN 'too_few_variables'
             WHEN p.resolution <> 'current' AND p.step_s <= 0 THEN 'bad_step'
             WHEN p.resolution <> 'current' AND len(list_filter(p.variables, lambda v:
                    (v.floats IS NOT NULL AND len(v.floats) <> CAST(ceil(greatest(p.time_end - p.time_start, 0) / p.step_s) AS BIGINT))
                    OR (v.longs IS NOT NULL AND len(v.longs) <> CAST(ceil(greatest(p.time_end - p.time_start, 0) / p.step_s) AS BIGINT)))) > 0
                 THEN 'length_mismatch'
        END AS problem,
        row_number() OVER (
            PARTITION BY p.dataset, p.latitude, p.longitude, p.resolution, p.start_date, p.end_date, p.forecast_days, p.past_days
            ORDER BY p.fetched_at DESC, p.payload_id DESC) AS rk
    FROM payloads p LEFT JOIN cat c ON c.resolution = p.resolution
),
newest AS (SELECT * FROM checked WHERE rk = 1),
joined AS (
    SELECT q.*, c.all_vars, n.payload_id AS chosen, n.problem
    FROM planned q
    LEFT JOIN cat c ON c.resolution = q.resolution
    LEFT JOIN newest n
      ON c.resolution IS NOT NULL AND NOT q.bad_parameter
     AND n.dataset IS NOT DISTINCT FROM q.dataset AND n.latitude IS NOT DISTINCT FROM q.latitude
     AND n.longitude IS NOT DISTINCT FROM q.longitude AND n.resolution IS NOT DISTINCT FROM q.resolution
     AND n.start_date IS NOT DISTINCT FROM q.start_date AND n.end_date IS NOT DISTINCT FROM q.end_date
     AND n.forecast_days IS NOT DISTINCT FROM q.forecast_days AND n.past_days IS NOT DISTINCT FROM q.past_days
),
status AS (
    SELECT *,
        CASE WHEN all_vars IS NULL THEN 'invalid_resolution'
             WHEN bad_parameter THEN 'invalid_parameter'
             WHEN chosen IS NULL THEN 'no_payload'
             WHEN problem IS NOT NULL THEN 'malformed_payload'
             ELSE 'ok' END AS status
    FROM joined
)
SELECT chosen AS payload_id, count(*) AS n_requests, min(received_at) AS first_request_at,
    max(received_at) AS last_request_at
FROM status WHERE status IN ('ok', 'malformed_payload') GROUP BY chosen
