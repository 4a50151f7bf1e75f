-- The resolved segment per master account.
-- uses: compare_segments, duplicate_fan_accounts
WITH people AS (
    SELECT coalesce(master_fan_id, fan_id) AS person,
        count(*) AS holder_accounts,
        sum(in_resolved_segment)::BIGINT AS lapsed_accounts
    FROM compare_segments LEFT JOIN duplicate_fan_accounts USING (fan_id)
    GROUP BY 1
),
visits AS (
    SELECT DISTINCT coalesce(master_fan_id, fan_id) AS person, product_id
    FROM fan_attendance
    JOIN fixtures USING (product_id)
    LEFT JOIN duplicate_fan_accounts USING (fan_id)
    WHERE recency <= 4
)
SELECT person AS master_fan_id, holder_accounts, lapsed_accounts,
    count(product_id) AS merged_fixtures,
    (merged_fixtures = 0)::INTEGER AS in_merged_segment
FROM people LEFT JOIN visits USING (person)
GROUP BY 1, 2, 3
