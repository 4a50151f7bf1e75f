-- Missing and unknown barcodes at four grains.
WITH rated AS (
    SELECT *, (ticket_identifier IN (SELECT ticket_identifier FROM ticket_line)) IS TRUE AS known
    FROM access_scan
),
grains AS (
    SELECT 'fixture_gate' AS grain, product_id, gate, ticket_identifier, known FROM rated
    UNION ALL SELECT 'fixture', product_id, NULL, ticket_identifier, known FROM rated
    UNION ALL SELECT 'gate', NULL, gate, ticket_identifier, known FROM rated
    UNION ALL SELECT 'all', NULL, NULL, ticket_identifier, known FROM rated
)
SELECT grain, product_id, gate,
    count(*) AS scans,
    count(*) - count(ticket_identifier) AS no_identifier,
    count(ticket_identifier) FILTER (NOT known) AS orphans,
    round(10000 * count(*) FILTER (NOT known) / count(*)) / 100 AS pct_unattributable
FROM grains
GROUP BY 1, 2, 3
