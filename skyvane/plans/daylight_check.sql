-- Stored daily steps with sunrise, sunset and daylight duration present: daylight against sunset minus sunrise.
WITH cat AS (SELECT resolution, count(*) AS n_catalog FROM catalog GROUP BY resolution),
p AS (
    SELECT p.*, c.n_catalog,
        CASE WHEN p.step_s > 0 THEN
            CASE WHEN p.time_end > p.time_start THEN CAST(ceil((p.time_end - p.time_start) / p.step_s) AS BIGINT) ELSE 0 END
        END AS n
    FROM payloads p JOIN cat c ON c.resolution = p.resolution
    WHERE p.resolution = 'daily'
),
valid AS (
    SELECT * FROM p
    WHERE coalesce(len(variables), 0) >= n_catalog AND step_s > 0 AND n > 0
      AND len(list_filter(variables, lambda v:
            (v.floats IS NOT NULL AND len(v.floats) <> n) OR (v.longs IS NOT NULL AND len(v.longs) <> n))) = 0
),
steps AS (SELECT v.*, s.i FROM valid v CROSS JOIN LATERAL (SELECT unnest(range(v.n)) AS i) s),
pos AS (
    SELECT max(position) FILTER (WHERE variable = 'sunrise') AS p_rise,
           max(position) FILTER (WHERE variable = 'sunset') AS p_set,
           max(position) FILTER (WHERE variable = 'daylight_duration') AS p_day
    FROM catalog WHERE resolution = 'daily'
),
per_step AS (
    SELECT s.payload_id, CAST(s.i AS INTEGER) AS step_index,
        make_timestamp((s.time_start + s.i * s.step_s + s.utc_offset_s) * 1000000) AS local_ts,
        s.variables[pos.p_rise + 1].longs[s.i + 1] AS sunrise,
        s.variables[pos.p_set + 1].longs[s.i + 1] AS sunset,
        CASE WHEN CAST(s.variables[pos.p_day + 1].floats[s.i + 1] AS VARCHAR) ILIKE '%nan' THEN NULL
             ELSE CAST(s.variables[pos.p_day + 1].floats[s.i + 1] AS DOUBLE) END AS daylight_s
    FROM steps s CROSS JOIN pos
)
SELECT payload_id, step_index, CAST(local_ts AS DATE) AS day, sunset - sunrise AS span_s, daylight_s,
    daylight_s - (sunset - sunrise) AS diff_s
FROM per_step
WHERE sunrise IS NOT NULL AND sunset IS NOT NULL AND daylight_s IS NOT NULL
