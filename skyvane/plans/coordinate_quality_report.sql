-- Distinct lookups per coordinate class: non-finite, defaulted, zero, outside the site region (1 degree margin), inside.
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
bounds AS (SELECT min(lat) - 1 AS lat0, max(lat) + 1 AS lat1, min(lon) - 1 AS lon0, max(lon) + 1 AS lon1 FROM sites)
SELECT CASE WHEN NOT isfinite(c.latitude) OR NOT isfinite(c.longitude) THEN 'non_finite'
            WHEN c.defaulted THEN 'defaulted'
            WHEN c.latitude = 0 AND c.longitude = 0 THEN 'zero'
            WHEN c.latitude < b.lat0 OR c.latitude > b.lat1 OR c.longitude < b.lon0 OR c.longitude > b.lon1 THEN 'outside'
            ELSE 'inside' END AS coordinate_class,
    count(*) AS n_requests
FROM coords c CROSS JOIN bounds b
GROUP BY 1
