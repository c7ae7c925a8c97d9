-- Each distinct lookup's coordinates read as numbers, each falling back to site 0's point on its own.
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
)
SELECT request_id, coalesce(plat, dlat) AS latitude, coalesce(plon, dlon) AS longitude,
    plat IS NULL AS lat_defaulted, plon IS NULL AS lon_defaulted
FROM parsed
