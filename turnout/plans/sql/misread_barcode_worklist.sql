-- Unknown scanned barcodes, and sold ones that differ in case, padding or a lost tail.
WITH tidied AS (
    SELECT ticket_identifier, count(scan_id) AS scans, count(ticket_line_id) > 0 AS is_sold,
        translate(
            trim(ticket_identifier, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'
        ) AS reading
    FROM (FROM access_scan UNION ALL BY NAME FROM ticket_line)
    WHERE ticket_identifier IS NOT NULL
    GROUP BY 1
)
SELECT o.ticket_identifier, o.scans, count(s.reading) AS candidates,
    if(candidates = 1, min(s.ticket_identifier), NULL) AS suggested_identifier
FROM tidied o
LEFT JOIN tidied s
    ON s.is_sold AND o.reading <> '' AND starts_with(s.reading, o.reading)
WHERE NOT o.is_sold
GROUP BY 1, 2
