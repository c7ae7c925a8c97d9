-- Distinct raw target dates read day before month over a fixed list of layouts; first valid date wins.
WITH d AS (SELECT DISTINCT date_raw, translate(date_raw, '/.', '--') AS s FROM requests WHERE date_raw IS NOT NULL)
SELECT date_raw, coalesce(
        CASE WHEN regexp_full_match(s, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
             THEN try(make_date(CAST(split_part(s, '-', 1) AS BIGINT), CAST(split_part(s, '-', 2) AS BIGINT), CAST(split_part(s, '-', 3) AS BIGINT))) END,
        CASE WHEN regexp_full_match(s, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
             THEN try(make_date(CAST(split_part(s, '-', 3) AS BIGINT), CAST(split_part(s, '-', 2) AS BIGINT), CAST(split_part(s, '-', 1) AS BIGINT))) END,
        CASE WHEN regexp_full_match(s, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
             THEN try(make_date(CAST(split_part(s, '-', 3) AS BIGINT), CAST(split_part(s, '-', 1) AS BIGINT), CAST(split_part(s, '-', 2) AS BIGINT))) END,
        CASE WHEN regexp_full_match(s, '[0-9]{8}')
             THEN try(make_date(CAST(substr(s, 1, 4) AS BIGINT), CAST(substr(s, 5, 2) AS BIGINT), CAST(substr(s, 7, 2) AS BIGINT))) END
    ) AS target_date
FROM d
