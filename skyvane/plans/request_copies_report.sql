-- Rows, distinct ids, copies and copied ids per log and local (UTC+7) arrival day.
WITH rows AS (
    SELECT 'requests' AS source, request_id, received_at FROM requests
    UNION ALL
    SELECT 'weather_requests' AS source, request_id, received_at FROM weather_requests
),
per_id AS (
    SELECT source, CAST(timezone('UTC', received_at) + INTERVAL 7 HOUR AS DATE) AS day, request_id, count(*) AS n
    FROM rows GROUP BY 1, 2, 3
)
SELECT source, day, sum(n) AS n_rows, count(*) AS n_distinct, sum(n) - count(*) AS n_copies,
    count(*) FILTER (WHERE n > 1) AS n_ids_copied
FROM per_id GROUP BY 1, 2
