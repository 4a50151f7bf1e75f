-- Scans without a barcode.
SELECT 'A. scans with no ticket identifier' AS check_name,
    count(*) AS total_scans,
    count(*) - count(ticket_identifier) AS unattributable,
    round(10000 * unattributable / nullif(total_scans, 0)) / 100 AS pct
FROM access_scan
