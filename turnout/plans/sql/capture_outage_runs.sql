-- Runs of five or more scans without a barcode at one gate of one fixture.
-- uses: timed_scans
WITH placed AS (
    SELECT *,
        row_number() OVER (PARTITION BY product_id, gate ORDER BY moment, scan_id) AS place,
        row_number() OVER (
            PARTITION BY product_id, gate, ticket_identifier IS NULL ORDER BY moment, scan_id
        ) AS place_in_kind
    FROM timed_scans
    WHERE moment IS NOT NULL
)
SELECT arg_min(scan_id, place) AS first_scan_id, product_id, gate,
    min(moment) AS started_at, max(moment) AS ended_at, count(*) AS scans
FROM placed
WHERE ticket_identifier IS NULL
GROUP BY product_id, gate, place - place_in_kind
HAVING count(*) >= 5
