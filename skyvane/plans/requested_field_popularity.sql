-- Trimmed, non-empty field tokens per log, each counted once per distinct request.
WITH rows AS (
    SELECT DISTINCT 'requests' AS source, request_id, fields FROM requests
    UNION ALL
    SELECT DISTINCT 'weather_requests' AS source, request_id, fields FROM weather_requests
),
tokens AS (
    SELECT source, request_id,
        list_distinct(list_filter(list_transform(string_split(fields, ','), lambda t: trim(t)), lambda t: t <> '')) AS toks
    FROM rows WHERE fields IS NOT NULL AND fields <> ''
)
SELECT source, token, count(*) AS n_requests
FROM (SELECT source, request_id, unnest(toks) AS token FROM tokens)
GROUP BY 1, 2
