-- Both segments for every window size.
-- uses: holder_fixtures
WITH rated AS (
    SELECT f.recency, NOT bool_or(seat_used) AS lapsed_if_naive, NOT bool_or(came) AS lapsed
    FROM fixtures f JOIN holder_fixtures h ON h.recency <= f.recency
    GROUP BY f.recency, h.fan_id
)
SELECT recency AS window_size,
    count(*) FILTER (lapsed_if_naive) AS naive_segment_size,
    count(*) FILTER (lapsed) AS resolved_segment_size,
    count(*) FILTER (lapsed AND NOT lapsed_if_naive) AS missed_by_naive,
    count(*) FILTER (lapsed_if_naive AND NOT lapsed) AS wrongly_targeted,
    round(1000 * missed_by_naive / nullif(resolved_segment_size, 0)) / 10
        AS pct_of_true_segment_missed
FROM fixtures LEFT JOIN rated USING (recency)
GROUP BY 1
