-- How each season seat was used at each match.
-- uses: fixtures, clean_ticket_lines, resolve_scans
WITH uses AS (
    SELECT l.ticket_line_id, l.purchaser_fan_id,
        CASE
            WHEN bool_or(resolution = 'resolved_seat_share') THEN 'lent'
            WHEN bool_or(resolution = 'resolved_transfer') THEN 'transferred'
            WHEN count(resolution) > 0 THEN 'own'
            WHEN f.product_id IS NOT NULL THEN 'unused'
        END AS usage,
        list(attendee_fan_id) FILTER (resolution = 'resolved_seat_share') AS borrowers
    FROM clean_ticket_lines l
    LEFT JOIN fixtures f ON true
    LEFT JOIN resolve_scans r ON r.ticket_line_id = l.ticket_line_id AND r.product_id = f.product_id
    WHERE l.product_type = 'SeasonTicket'
    GROUP BY 1, 2, f.product_id
)
SELECT ticket_line_id, purchaser_fan_id,
    count(*) FILTER (usage = 'own') AS own_fixtures,
    count(*) FILTER (usage = 'lent') AS lent_fixtures,
    count(*) FILTER (usage = 'transferred') AS transferred_fixtures,
    count(*) FILTER (usage = 'unused') AS unused_fixtures,
    list_unique(flatten(list(borrowers)))::BIGINT AS guests
FROM uses
GROUP BY 1, 2
