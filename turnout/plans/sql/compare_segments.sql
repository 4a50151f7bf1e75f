-- Every holder over the last four fixtures, under both methods.
-- uses: holder_fixtures
SELECT fan_id,
    count(*) FILTER (recency <= 4 AND seat_used) AS naive_fixtures,
    count(*) FILTER (recency <= 4 AND came) AS resolved_fixtures,
    (naive_fixtures = 0)::INTEGER AS in_naive_segment,
    (resolved_fixtures = 0)::INTEGER AS in_resolved_segment
FROM holders LEFT JOIN holder_fixtures USING (fan_id)
GROUP BY 1
