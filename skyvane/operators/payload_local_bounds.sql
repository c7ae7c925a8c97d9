-- Local first and end time of every response's axis and its step count.
SELECT payload_id,
    make_timestamp((time_start + utc_offset_s) * 1000000) AS local_start,
    make_timestamp((time_end + utc_offset_s) * 1000000) AS local_end,
    CASE WHEN step_s > 0 THEN
        CASE WHEN time_end > time_start THEN CAST(ceil((time_end - time_start) / step_s) AS BIGINT) ELSE 0 END
    END AS n_steps
FROM payloads
