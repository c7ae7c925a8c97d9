-- Per site: lookups and distinct points whose nearest site it is, their distances, and defaulted lookups.
WITH req AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY received_at) AS k FROM requests)
    WHERE k = 1
),
dflt AS (SELECT lat AS dlat, lon AS dlon FROM sites WHERE site_ord = 0),
parsed AS (
    SELECT r.request_id, d.dlat, d.dlon,
        CASE WHEN regexp_full_match(trim(r.latitude), '[+-]?(([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))')
             THEN TRY_CAST(trim(r.latitude) AS DOUBLE) END AS plat,
        CASE WHEN regexp_full_match(trim(r.longitude), '[+-]?(([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))')
             THEN TRY_CAST(trim(r.longitude) AS DOUBLE) END AS plon
    FROM req r CROSS JOIN dflt d
),
coords AS (
    SELECT request_id, coalesce(plat, dlat) AS latitude, coalesce(plon, dlon) AS longitude,
        plat IS NULL OR plon IS NULL AS defaulted
    FROM parsed
),
ranked AS (
    SELECT c.*, s.site_ord,
        2 * 6371 * atan2(sqrt(least(greatest(h.a, 0), 1)), sqrt(1 - least(greatest(h.a, 0), 1))) AS km,
        row_number() OVER (PARTITION BY c.request_id
            ORDER BY 2 * 6371 * atan2(sqrt(least(greatest(h.a, 0), 1)), sqrt(1 - least(greatest(h.a, 0), 1))), s.site_ord) AS rk
    FROM coords c CROSS JOIN sites s
    CROSS JOIN LATERAL (SELECT
        pow(sin(radians(s.lat - c.latitude) / 2), 2)
        + cos(radians(c.latitude)) * cos(radians(s.lat)) * pow(sin(radians(s.lon - c.longitude) / 2), 2) AS a) h
    WHERE isfinite(c.latitude) AND isfinite(c.longitude)
),
per_site AS (
    SELECT site_ord, count(*) AS n_requests, count(DISTINCT (latitude, longitude)) AS n_points,
        avg(km) AS mean_km, max(km) AS max_km, count(*) FILTER (WHERE defaulted) AS n_defaulted
    FROM ranked WHERE rk = 1 GROUP BY site_ord
)
SELECT s.site_ord, s.province, coalesce(p.n_requests, 0) AS n_requests, coalesce(p.n_points, 0) AS n_points,
    p.mean_km, p.max_km, coalesce(p.n_defaulted, 0) AS n_defaulted
FROM sites s LEFT JOIN per_site p ON p.site_ord = s.site_ord
