-- Both segments after each fixture from the fourth on.
-- uses: holder_fixtures
WITH rated AS (
    SELECT f.product_id, h.fan_id,
        NOT bool_or(seat_used) AS lapsed_if_naive,
        NOT bool_or(came) AS lapsed,
        lag(lapsed) OVER (PARTITION BY h.fan_id ORDER BY f.fixture_number) AS was_lapsed
    FROM fixtures f
    JOIN holder_fixtures h ON h.fixture_number BETWEEN f.fixture_number - 3 AND f.fixture_number
    GROUP BY f.product_id, f.fixture_number, h.fan_id
)
SELECT product_id, fixture_number,
    count(*) FILTER (lapsed_if_naive) AS naive_segment_size,
    count(*) FILTER (lapsed) AS resolved_segment_size,
    count(*) FILTER (lapsed AND NOT lapsed_if_naive) AS missed_by_naive,
    if(fixture_number = 4, NULL, count(*) FILTER (lapsed AND NOT was_lapsed)) AS newly_lapsed,
    if(fixture_number = 4, NULL, count(*) FILTER (was_lapsed AND NOT lapsed)) AS reactivated
FROM fixtures LEFT JOIN rated USING (product_id)
WHERE fixture_number >= 4
GROUP BY 1, 2
