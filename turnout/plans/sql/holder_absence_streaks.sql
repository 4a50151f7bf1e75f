-- Each holder's visits and absences.
-- uses: holder_fixtures
WITH absences AS (
    SELECT *,
        fixture_number
            - max(if(came, fixture_number, 0)) OVER (PARTITION BY fan_id ORDER BY fixture_number)
            AS absent_for
    FROM holder_fixtures
)
SELECT fan_id,
    count(*) FILTER (came) AS fixtures_attended,
    arg_max(product_id, fixture_number) FILTER (came) AS last_product_id,
    coalesce(max(absent_for), 0)::BIGINT AS longest_absence,
    coalesce(arg_max(absent_for, fixture_number), 0)::BIGINT AS current_absence
FROM holders LEFT JOIN absences USING (fan_id)
GROUP BY 1
