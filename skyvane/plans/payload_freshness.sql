-- Newest response per specification as of the latest fetch, its age in whole seconds and freshness.
WITH cutoff AS (SELECT max(fetched_at) AS t FROM payloads),
ranked AS (
    SELECT p.*, row_number() OVER (
        PARTITION BY dataset, latitude, longitude, resolution, start_date, end_date, forecast_days, past_days
        ORDER BY fetched_at DESC, payload_id DESC) AS rk
    FROM payloads p, cutoff WHERE p.fetched_at <= cutoff.t
)
SELECT dataset, latitude, longitude, resolution, start_date, end_date, forecast_days, past_days, payload_id,
    CAST(floor((epoch_us(cutoff.t) - epoch_us(fetched_at)) / 1e6) AS BIGINT) AS age_s,
    floor((epoch_us(cutoff.t) - epoch_us(fetched_at)) / 1e6) < 3600 AS fresh
FROM ranked, cutoff WHERE rk = 1
