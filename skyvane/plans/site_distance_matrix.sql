-- Haversine distance for every ordered pair of sites, the diagonal included.
SELECT a.site_ord AS site_a, b.site_ord AS site_b,
    2 * 6371 * atan2(sqrt(least(greatest(h.x, 0), 1)), sqrt(1 - least(greatest(h.x, 0), 1))) AS distance_km
FROM sites a CROSS JOIN sites b
CROSS JOIN LATERAL (SELECT
    pow(sin(radians(b.lat - a.lat) / 2), 2)
    + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2) AS x) h
