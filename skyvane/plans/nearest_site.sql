-- Nearest named site for every distinct parsed point, by ranking all sites per point.
WITH dflt AS (SELECT lat AS dlat, lon AS dlon FROM sites WHERE site_ord = 0),
parsed AS (
    SELECT DISTINCT
        coalesce(CASE WHEN regexp_full_match(trim(r.latitude), '[+-]?(([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))')
                      THEN TRY_CAST(trim(r.latitude) AS DOUBLE) END, d.dlat) AS latitude,
        coalesce(CASE WHEN regexp_full_match(trim(r.longitude), '[+-]?(([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))')
                      THEN TRY_CAST(trim(r.longitude) AS DOUBLE) END, d.dlon) AS longitude
    FROM requests r CROSS JOIN dflt d
),
points AS (SELECT * FROM parsed WHERE isfinite(latitude) AND isfinite(longitude)),
ranked AS (
    SELECT p.latitude, p.longitude, s.site_ord, s.province,
        2 * 6371 * atan2(sqrt(least(greatest(h.a, 0), 1)), sqrt(1 - least(greatest(h.a, 0), 1))) AS distance_km
    FROM points p CROSS JOIN sites s
    CROSS JOIN LATERAL (SELECT
        pow(sin(radians(s.lat - p.latitude) / 2), 2)
        + cos(radians(p.latitude)) * cos(radians(s.lat)) * pow(sin(radians(s.lon - p.longitude) / 2), 2) AS a) h
)
SELECT latitude, longitude, site_ord, province, distance_km
FROM (SELECT *, row_number() OVER (PARTITION BY latitude, longitude ORDER BY distance_km, site_ord) AS rk FROM ranked)
WHERE rk = 1
