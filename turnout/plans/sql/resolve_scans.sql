-- Every combination of a scan with its lines and their transfers, and the strongest claim in each.
WITH owned_lines AS (
    SELECT ticket_identifier, ticket_line_id, purchaser_fan_id, to_fan_id AS new_owner
    FROM ticket_line
    LEFT JOIN (FROM ticket_transfer WHERE product_id IS NULL) USING (ticket_line_id)
),
claims AS (
    SELECT access_scan.*, ticket_line_id, purchaser_fan_id, new_owner, to_fan_id AS borrower
    FROM access_scan
    JOIN owned_lines USING (ticket_identifier)
    LEFT JOIN ticket_transfer USING (ticket_line_id, product_id)
),
outcomes AS (
    SELECT *, borrower AS attendee_fan_id, 'resolved_seat_share' AS resolution
    FROM claims WHERE borrower IS NOT NULL
    UNION ALL BY NAME
    SELECT *, new_owner AS attendee_fan_id, 'resolved_transfer' AS resolution
    FROM claims WHERE borrower IS NULL AND new_owner IS NOT NULL
    UNION ALL BY NAME
    SELECT *, purchaser_fan_id AS attendee_fan_id, 'resolved_purchaser' AS resolution
    FROM claims WHERE borrower IS NULL AND new_owner IS NULL
    UNION ALL BY NAME
    SELECT *, if(
        ticket_identifier IS NULL,
        'unattributable_no_identifier',
        'unattributable_orphan_identifier'
    ) AS resolution
    FROM access_scan ANTI JOIN ticket_line USING (ticket_identifier)
)
SELECT scan_id, product_id, gate, ticket_identifier, ticket_line_id, purchaser_fan_id,
    attendee_fan_id, resolution
FROM outcomes
