-- The scans after every accepted delivery has been applied, newest last.
-- uses: ingest_scan_webhooks
WITH versions AS (
    FROM access_scan UNION ALL BY NAME FROM ingest_scan_webhooks WHERE scan_id IS NOT NULL
),
latest AS (
    SELECT scan_id, product_id, ticket_identifier, scanned_at, gate
    FROM versions
    QUALIFY 1 = row_number() OVER (
        PARTITION BY scan_id ORDER BY received_at DESC NULLS LAST, delivery_id DESC
    )
)
SELECT *, 'unchanged' AS origin FROM (FROM latest INTERSECT FROM access_scan)
UNION ALL
SELECT *, if(scan_id IN (SELECT scan_id FROM access_scan), 'updated', 'inserted')
FROM (FROM latest EXCEPT FROM access_scan)
