-- Each cohort of first-time visitors at its own and every later fixture.
-- uses: fixtures, fan_attendance
WITH cohorts AS (
    SELECT fan_id, min(fixture_number) AS first_number,
        arg_min(product_id, fixture_number) AS cohort
    FROM fan_attendance JOIN fixtures USING (product_id)
    GROUP BY 1
)
SELECT cohort AS cohort_product_id, f.product_id, fixture_number - first_number AS fixtures_since,
    count(*) AS cohort_size,
    count(a.fan_id) AS attending_fans,
    round(10000 * attending_fans / cohort_size) / 100 AS pct_retained
FROM cohorts c
JOIN fixtures f ON fixture_number >= first_number
LEFT JOIN fan_attendance a ON a.fan_id = c.fan_id AND a.product_id = f.product_id
GROUP BY 1, 2, 3
