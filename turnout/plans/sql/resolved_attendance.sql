-- The recent fixtures that each holder came to.
-- uses: compare_segments
SELECT fan_id, resolved_fixtures AS fixtures_attended FROM compare_segments
