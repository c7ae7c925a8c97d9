-- Valid daily, hourly and 15-minute responses as one row per step and catalog variable.
WITH cat AS (SELECT resolution, count(*) AS n_catalog FROM catalog GROUP BY resolution),
p AS (
    SELECT p.*, c.n_catalog,
        CASE WHEN p.step_s > 0 THEN
            CASE WHEN p.time_end > p.time_start THEN CAST(ceil((p.time_end - p.time_start) / p.step_s) AS BIGINT) ELSE 0 END
        END AS n
    FROM payloads p JOIN cat c ON c.resolution = p.resolution
    WHERE p.resolution IN ('daily', 'hourly', 'minutely_15')
),
valid AS (
    SELECT * FROM p
    WHERE coalesce(len(variables), 0) >= n_catalog AND step_s > 0 AND n > 0
      AND len(list_filter(variables, lambda v:
            (v.floats IS NOT NULL AND len(v.floats) <> n) OR (v.longs IS NOT NULL AND len(v.longs) <> n))) = 0
),
steps AS (SELECT v.*, s.i FROM valid v CROSS JOIN LATERAL (SELECT unnest(range(v.n)) AS i) s)
SELECT s.payload_id, CAST(s.i AS INTEGER) AS step_index,
    make_timestamp((s.time_start + s.i * s.step_s + s.utc_offset_s) * 1000000) AS local_ts,
    c.variable,
    CASE WHEN NOT c.is_int64 THEN
        CASE WHEN isnan(CAST(s.variables[c.position + 1].floats[s.i + 1] AS DOUBLE)) THEN NULL
             ELSE CAST(s.variables[c.position + 1].floats[s.i + 1] AS DOUBLE) END
    END AS value,
    CASE WHEN c.is_int64 THEN s.variables[c.position + 1].longs[s.i + 1] END AS int_value
FROM steps s JOIN catalog c ON c.resolution = s.resolution
