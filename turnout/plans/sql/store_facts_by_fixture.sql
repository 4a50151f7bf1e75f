-- The rows of the three fact tables per catalogue product, and in the part that all others share.
-- uses: fixtures, resolve_scans
WITH facts AS (
    SELECT product_id, 'scan' AS kind FROM access_scan
    UNION ALL SELECT product_id, 'till' FROM cashless_transaction
    UNION ALL SELECT product_id, 'resolved' FROM resolve_scans
    UNION ALL SELECT NULL, NULL
)
SELECT p.product_id, p.product_type, CASE WHEN recency <= 4 THEN recency END AS window_place,
    count(*) FILTER (kind = 'scan') AS scans,
    count(*) FILTER (kind = 'till') AS till_events,
    count(*) FILTER (kind = 'resolved') AS resolved_rows
FROM facts
FULL JOIN product_catalogue p ON p.product_id = facts.product_id
LEFT JOIN fixtures f ON f.product_id = p.product_id
GROUP BY 1, 2, 3
