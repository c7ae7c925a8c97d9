-- Present hourly weather codes per nearest site and month of the local hour.
WITH cat AS (SELECT resolution, count(*) AS n_catalog FROM catalog GROUP BY resolution),
p AS (
    SELECT p.*, c.n_catalog,
        CASE WHEN p.step_s > 0 THEN
            CASE WHEN p.time_end > p.time_start THEN CAST(ceil((p.time_end - p.time_start) / p.step_s) AS BIGINT) ELSE 0 END
        END AS n
    FROM payloads p JOIN cat c ON c.resolution = p.resolution
    WHERE p.resolution = 'hourly'
),
valid AS (
    SELECT * FROM p
    WHERE coalesce(len(variables), 0) >= n_catalog AND step_s > 0 AND n > 0
      AND len(list_filter(variables, lambda v:
            (v.floats IS NOT NULL AND len(v.floats) <> n) OR (v.longs IS NOT NULL AND len(v.longs) <> n))) = 0
),
steps AS (SELECT v.*, s.i FROM valid v CROSS JOIN LATERAL (SELECT unnest(range(v.n)) AS i) s),
expanded AS (
    SELECT s.latitude, s.longitude, s.fetched_at, s.payload_id,
        make_timestamp((s.time_start + s.i * s.step_s + s.utc_offset_s) * 1000000) AS local_ts,
        c.variable,
        CASE WHEN CAST(s.variables[c.position + 1].floats[s.i + 1] AS VARCHAR) ILIKE '%nan' THEN NULL
             ELSE CAST(s.variables[c.position + 1].floats[s.i + 1] AS DOUBLE) END AS value
    FROM steps s JOIN catalog c ON c.resolution = 'hourly'
    WHERE c.variable IN ('weather_code')
),
series AS (
    SELECT latitude, longitude, local_ts, variable, value FROM (
        SELECT *, row_number() OVER (PARTITION BY latitude, longitude, local_ts, variable
                                     ORDER BY fetched_at DESC, payload_id DESC) AS rk
        FROM expanded)
    WHERE rk = 1
),
locs AS (SELECT DISTINCT latitude, longitude FROM series),
near AS (
    SELECT latitude, longitude, province FROM (
        SELECT l.latitude, l.longitude, s.province,
            row_number() OVER (PARTITION BY l.latitude, l.longitude ORDER BY
                2 * 6371 * atan2(sqrt(least(greatest(h.a, 0), 1)), sqrt(1 - least(greatest(h.a, 0), 1))), s.site_ord) AS rk
        FROM locs l CROSS JOIN sites s
        CROSS JOIN LATERAL (SELECT
            pow(sin(radians(s.lat - l.latitude) / 2), 2)
            + cos(radians(l.latitude)) * cos(radians(s.lat)) * pow(sin(radians(s.lon - l.longitude) / 2), 2) AS a) h)
    WHERE rk = 1
)
SELECT n.province, CAST(date_trunc('month', s.local_ts) AS DATE) AS month, CAST(trunc(s.value) AS INTEGER) AS weather_code,
    count(*) AS n_hours
FROM series s JOIN near n ON n.latitude = s.latitude AND n.longitude = s.longitude
WHERE s.value IS NOT NULL
GROUP BY 1, 2, 3
