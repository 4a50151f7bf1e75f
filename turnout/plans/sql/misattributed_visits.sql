-- Fans whose fixtures as a buyer and as an attendee differ.
-- uses: fixtures, resolve_scans
WITH at_matches AS (FROM resolve_scans SEMI JOIN fixtures USING (product_id)),
naive AS (SELECT DISTINCT purchaser_fan_id AS fan_id, product_id, 1 AS bought FROM at_matches),
resolved AS (SELECT DISTINCT attendee_fan_id AS fan_id, product_id, 1 AS came FROM at_matches)
SELECT fan_id,
    count(bought) AS naive_fixtures,
    count(came) AS resolved_fixtures,
    count(*) - count(came) AS wrongly_credited,
    count(*) - count(bought) AS uncredited
FROM naive FULL JOIN resolved USING (fan_id, product_id)
WHERE fan_id IS NOT NULL
GROUP BY 1
HAVING wrongly_credited + uncredited > 0
