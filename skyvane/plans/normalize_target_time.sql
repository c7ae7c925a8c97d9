-- Each distinct lookup's local target hour: midnight of the parsed date plus the parsed hour.
WITH req AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY received_at) AS k FROM requests)
    WHERE k = 1
),
parts AS (
    SELECT request_id, translate(date_raw, '/.', '--') AS s,
        regexp_extract(hour_raw, '[0-9]+', 0) AS hrun, ltrim(regexp_extract(hour_raw, '[0-9]+', 0), '0') AS hdigits
    FROM req
),
parsed AS (SELECT request_id, coalesce(
        CASE WHEN regexp_full_match(s, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
             THEN try(make_date(CAST(split_part(s, '-', 1) AS BIGINT), CAST(split_part(s, '-', 2) AS BIGINT), CAST(split_part(s, '-', 3) AS BIGINT))) END,
        CASE WHEN regexp_full_match(s, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
             THEN try(make_date(CAST(split_part(s, '-', 3) AS BIGINT), CAST(split_part(s, '-', 2) AS BIGINT), CAST(split_part(s, '-', 1) AS BIGINT))) END,
        CASE WHEN regexp_full_match(s, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
             THEN try(make_date(CAST(split_part(s, '-', 3) AS BIGINT), CAST(split_part(s, '-', 1) AS BIGINT), CAST(split_part(s, '-', 2) AS BIGINT))) END,
        CASE WHEN regexp_full_match(s, '[0-9]{8}')
             THEN try(make_date(CAST(substr(s, 1, 4) AS BIGINT), CAST(substr(s, 5, 2) AS BIGINT), CAST(substr(s, 7, 2) AS BIGINT))) END
    ) AS tdate, CASE WHEN hrun = '' THEN NULL
         WHEN hdigits = '' THEN 0
         WHEN length(hdigits) <= 2 AND CAST(hdigits AS INT) <= 23 THEN CAST(hdigits AS INT) END AS thour FROM parts)
SELECT request_id,
    CASE WHEN tdate IS NOT NULL AND thour IS NOT NULL THEN CAST(tdate AS TIMESTAMP) + to_hours(CAST(thour AS BIGINT)) END AS target_ts,
    tdate IS NOT NULL AS date_valid, thour IS NOT NULL AS hour_valid
FROM parsed
