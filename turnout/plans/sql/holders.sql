-- Each season holder once.
-- uses: season_holders
SELECT DISTINCT fan_id FROM season_holders
