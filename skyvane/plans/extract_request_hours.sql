-- Distinct raw target hours: the first ASCII digit run, valid from 0 to 23.
WITH h AS (
    SELECT DISTINCT hour_raw, regexp_extract(hour_raw, '[0-9]+', 0) AS hrun,
        ltrim(regexp_extract(hour_raw, '[0-9]+', 0), '0') AS hdigits
    FROM requests WHERE hour_raw IS NOT NULL
)
SELECT hour_raw, CASE WHEN hrun = '' THEN NULL
         WHEN hdigits = '' THEN 0
         WHEN length(hdigits) <= 2 AND CAST(hdigits AS INT) <= 23 THEN CAST(hdigits AS INT) END AS target_hour
FROM h
