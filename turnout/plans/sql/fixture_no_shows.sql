-- Each match's uncancelled tickets, and the range in which the number of unused ones lies.
-- uses: seat_holder_at_kickoff
WITH scanned AS (
    SELECT product_id, ticket_identifier, count(*) AS scans FROM access_scan GROUP BY ALL
),
valid_seats AS (
    SELECT s.product_id, ticket_identifier,
        row_number() OVER (PARTITION BY s.product_id, ticket_identifier) AS sharer
    FROM seat_holder_at_kickoff s JOIN ticket_line USING (ticket_line_id)
    WHERE status IS DISTINCT FROM 2
),
unmatched AS (
    SELECT product_id, count(ticket_identifier) AS odd, count(*) - odd AS missing
    FROM access_scan ANTI JOIN ticket_line USING (ticket_identifier)
    GROUP BY 1
)
SELECT product_id, count(sharer) AS tickets, count(*) FILTER (sharer <= scans) AS scanned_tickets,
    coalesce(max(missing), 0) AS no_identifier, coalesce(max(odd), 0) AS orphan_scans,
    greatest(tickets - scanned_tickets - no_identifier - orphan_scans, 0) AS no_shows_at_least,
    tickets - count(*) FILTER (sharer = 1 AND scans > 0) AS no_shows_at_most
FROM fixtures
LEFT JOIN valid_seats USING (product_id)
LEFT JOIN scanned USING (product_id, ticket_identifier)
LEFT JOIN unmatched USING (product_id)
GROUP BY 1
