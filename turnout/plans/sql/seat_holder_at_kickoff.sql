-- The holder of each ticket at each kick-off that it admits to.
-- uses: fixtures, clean_ticket_lines, timed_transfers
WITH seats AS (
    SELECT l.ticket_line_id, f.product_id, l.purchaser_fan_id, l.ticket_identifier,
        t.moment AS kickoff
    FROM clean_ticket_lines l
    JOIN fixtures f ON l.product_type = 'SeasonTicket' OR l.product_id = f.product_id
    LEFT JOIN time_texts t ON t.raw = f.product_date
)
SELECT s.ticket_line_id, s.product_id,
    coalesce(x.to_fan_id, s.purchaser_fan_id) AS holder_fan_id,
    CASE
        WHEN x.product_id IS NOT NULL THEN 'seat_share'
        WHEN x.to_fan_id IS NOT NULL THEN 'transfer'
        ELSE 'purchaser'
    END AS held_by,
    EXISTS (
        SELECT 1 FROM access_scan a
        WHERE a.ticket_identifier = s.ticket_identifier AND a.product_id = s.product_id
    ) AS was_scanned
FROM seats s
LEFT JOIN timed_transfers x
    ON x.ticket_line_id = s.ticket_line_id
    AND (x.product_id IS NULL OR x.product_id = s.product_id)
    AND (x.moment > s.kickoff) IS NOT TRUE
QUALIFY 1 = row_number() OVER (
    PARTITION BY s.ticket_line_id, s.product_id
    ORDER BY x.product_id IS NULL, x.moment DESC NULLS LAST, x.to_fan_id DESC
)
