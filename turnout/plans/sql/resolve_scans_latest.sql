-- One row per scan, from its newest line and that line's latest share, else latest transfer.
-- uses: timed_transfers
SELECT s.scan_id, s.product_id, s.gate, s.ticket_identifier, l.ticket_line_id, l.purchaser_fan_id,
    coalesce(x.to_fan_id, l.purchaser_fan_id) AS attendee_fan_id,
    CASE
        WHEN x.product_id IS NOT NULL THEN 'resolved_seat_share'
        WHEN x.to_fan_id IS NOT NULL THEN 'resolved_transfer'
        WHEN l.ticket_line_id IS NOT NULL THEN 'resolved_purchaser'
        WHEN s.ticket_identifier IS NOT NULL THEN 'unattributable_orphan_identifier'
        ELSE 'unattributable_no_identifier'
    END AS resolution
FROM access_scan s
LEFT JOIN ticket_line l USING (ticket_identifier)
LEFT JOIN timed_transfers x
    ON x.ticket_line_id = l.ticket_line_id AND (x.product_id IS NULL OR x.product_id = s.product_id)
QUALIFY 1 = row_number() OVER (
    PARTITION BY s.scan_id
    ORDER BY l.ticket_line_id DESC, x.product_id IS NULL, x.moment DESC NULLS LAST, x.to_fan_id DESC
)
