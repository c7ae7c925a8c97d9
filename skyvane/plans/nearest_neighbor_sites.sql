-- Each site's nearest other site by haversine distance, ties to the lower site_ord.
WITH pairs AS (
    SELECT a.site_ord, b.site_ord AS neighbor_ord,
        2 * 6371 * atan2(sqrt(least(greatest(h.x, 0), 1)), sqrt(1 - least(greatest(h.x, 0), 1))) AS distance_km
    FROM sites a JOIN sites b ON a.site_ord <> b.site_ord
    CROSS JOIN LATERAL (SELECT
        pow(sin(radians(b.lat - a.lat) / 2), 2)
        + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2) AS x) h
)
SELECT site_ord, neighbor_ord, distance_km
FROM (SELECT *, row_number() OVER (PARTITION BY site_ord ORDER BY distance_km, neighbor_ord) AS rk FROM pairs)
WHERE rk = 1
