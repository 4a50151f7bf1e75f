-- Each match's scans by kind, and its distinct buyers and attendees.
-- uses: fixtures, resolve_scans
SELECT product_id,
    count(DISTINCT scan_id) AS scans,
    count(DISTINCT scan_id) FILTER (attendee_fan_id IS NOT NULL) AS attributed,
    count(*) FILTER (resolution = 'unattributable_no_identifier') AS no_identifier,
    count(*) FILTER (resolution = 'unattributable_orphan_identifier') AS orphans,
    scans - attributed - no_identifier - orphans AS ownerless,
    count(DISTINCT purchaser_fan_id) AS naive_fans,
    count(DISTINCT attendee_fan_id) AS resolved_fans
FROM fixtures LEFT JOIN resolve_scans USING (product_id)
GROUP BY 1
