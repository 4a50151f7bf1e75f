-- Scans whose every matching line has a fault, with the newest such line.
WITH rated AS (
    SELECT s.scan_id, s.product_id, l.ticket_line_id, l.product_id AS ticket_product_id,
        CASE
            WHEN l.status = 2 THEN 'cancelled'
            WHEN p.product_id IS NULL THEN 'unknown_product'
            WHEN p.product_type = 'SeasonTicket' THEN NULL
            WHEN s.product_id <> l.product_id THEN 'wrong_product'
        END AS fault
    FROM access_scan s
    JOIN ticket_line l USING (ticket_identifier)
    LEFT JOIN product_catalogue p ON p.product_id = l.product_id
)
SELECT * FROM rated
QUALIFY bool_and(fault IS NOT NULL) OVER (PARTITION BY scan_id)
    AND ticket_line_id = max(ticket_line_id) OVER (PARTITION BY scan_id)
