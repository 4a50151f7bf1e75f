-- The recent fixtures at which each holder's seats were scanned.
-- uses: compare_segments
SELECT fan_id, naive_fixtures AS fixtures_attended FROM compare_segments
