-- Every free-text time without padding, and parsed.
-- uses: raw_times, time_texts
SELECT table_name, record_id, raw AS raw_time,
    if(encoding = 'zero_date', NULL, nullif(trim(replace(raw, chr(160), ' '), ' '), ''))
        AS scrubbed_time,
    moment AS event_at
FROM raw_times LEFT JOIN time_texts USING (raw)
