-- Requested dataset names outside the served ones (null included), over distinct weather requests.
WITH req AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY received_at) AS k FROM weather_requests)
    WHERE k = 1
)
SELECT api_type, count(*) AS n_requests, min(received_at) AS first_seen, max(received_at) AS last_seen
FROM req WHERE api_type IS NULL OR api_type NOT IN ('forecast', 'archive', 'air_quality')
GROUP BY api_type
