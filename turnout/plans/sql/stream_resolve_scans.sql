-- Resolved rows, scans and attendees per product and outcome.
-- uses: resolve_scans
SELECT product_id, resolution, count(*) AS resolved_rows,
    count(DISTINCT scan_id) AS scans, count(DISTINCT attendee_fan_id) AS attendees
FROM resolve_scans
GROUP BY 1, 2
