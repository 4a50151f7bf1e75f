-- Holders, revenue and renewals for each combination of the two lapsed flags.
-- uses: compare_segments, labelled_lines
WITH cells(in_naive_segment, in_resolved_segment) AS (VALUES (0, 0), (0, 1), (1, 0), (1, 1)),
revenue AS (
    SELECT fan_id, sum(cents) AS cents
    FROM season_holders JOIN labelled_lines USING (ticket_line_id)
    GROUP BY 1
)
SELECT in_naive_segment, in_resolved_segment,
    count(c.fan_id) AS holders,
    coalesce(sum(cents), 0)::BIGINT AS season_cents,
    count(o.fan_id) AS decided,
    count(*) FILTER (renewed = 1) AS renewals,
    round(10000 * renewals / nullif(decided, 0)) / 100 AS pct_renewed
FROM cells
LEFT JOIN compare_segments c USING (in_naive_segment, in_resolved_segment)
LEFT JOIN revenue r ON r.fan_id = c.fan_id
LEFT JOIN renewal_outcome o ON o.fan_id = c.fan_id
GROUP BY 1, 2
