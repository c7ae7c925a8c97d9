-- Sites breaking a rule, with the first rule broken.
SELECT site_ord, problem FROM (
    SELECT s.site_ord,
        CASE WHEN s.site_ord IS NULL OR s.province IS NULL OR s.lat IS NULL OR s.lon IS NULL THEN 'null_value'
             WHEN NOT isfinite(s.lat) OR NOT isfinite(s.lon) THEN 'non_finite'
             WHEN abs(s.lat) > 90 OR abs(s.lon) > 180 THEN 'out_of_range'
             WHEN EXISTS (SELECT 1 FROM sites o WHERE o.province = s.province AND o.site_ord < s.site_ord) THEN 'duplicate_name'
             WHEN EXISTS (SELECT 1 FROM sites o WHERE o.lat = s.lat AND o.lon = s.lon AND o.site_ord < s.site_ord) THEN 'duplicate_point'
        END AS problem
    FROM sites s)
WHERE problem IS NOT NULL
