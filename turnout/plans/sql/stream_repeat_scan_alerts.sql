-- Scans at most 900 seconds after the previous one of their barcode and product.
-- uses: timed_scans
SELECT scan_id, product_id, ticket_identifier, moment AS scan_time,
    lag(scan_id) OVER in_order AS previous_scan_id,
    date_diff('second', lag(moment) OVER in_order, moment) AS gap_seconds,
    (gate = lag(gate) OVER in_order) IS TRUE AS same_gate
FROM timed_scans
WHERE product_id IS NOT NULL AND ticket_identifier <> '' AND moment IS NOT NULL
WINDOW in_order AS (PARTITION BY product_id, ticket_identifier ORDER BY moment, scan_id)
QUALIFY gap_seconds <= 900
