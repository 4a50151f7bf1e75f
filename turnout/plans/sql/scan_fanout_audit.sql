-- Scans with more than one resolved row.
-- uses: resolve_scans
SELECT scan_id, product_id,
    count(*) AS resolved_rows,
    count(DISTINCT ticket_line_id) AS matching_lines,
    count(DISTINCT attendee_fan_id) AS attendees
FROM resolve_scans
GROUP BY 1, 2
HAVING count(*) > 1
