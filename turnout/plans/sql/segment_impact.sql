-- Both segment sizes and the lapsed holders whose seat was in use.
-- uses: compare_segments
SELECT count(*) FILTER (naive_fixtures = 0) AS naive_segment_size,
    count(*) FILTER (resolved_fixtures = 0) AS resolved_segment_size,
    count(*) FILTER (resolved_fixtures = 0 AND naive_fixtures > 0) AS missed_by_naive,
    round(1000 * missed_by_naive / nullif(resolved_segment_size, 0)) / 10
        AS pct_of_true_segment_missed
FROM compare_segments
