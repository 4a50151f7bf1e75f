-- Rows per table and time encoding.
-- uses: raw_times, time_texts
SELECT table_name, coalesce(encoding, 'unparsed') AS encoding,
    count(*) AS row_count,
    count(*) FILTER (is_castable IS NOT TRUE) AS uncastable,
    min(moment) AS earliest_at,
    max(moment) AS latest_at
FROM raw_times LEFT JOIN time_texts USING (raw)
GROUP BY 1, 2
