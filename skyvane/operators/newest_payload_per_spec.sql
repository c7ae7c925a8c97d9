-- Newest response per fetch specification (null equals null), ranked by fetch time then id.
SELECT dataset, latitude, longitude, resolution, start_date, end_date, forecast_days, past_days,
    payload_id, fetched_at, n_payloads
FROM (
    SELECT *,
        row_number() OVER w_desc AS rk,
        count(*) OVER w AS n_payloads
    FROM payloads
    WINDOW w AS (PARTITION BY dataset, latitude, longitude, resolution, start_date, end_date, forecast_days, past_days),
           w_desc AS (w ORDER BY fetched_at DESC, payload_id DESC)
)
WHERE rk = 1
