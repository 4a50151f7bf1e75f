-- Ticket lines without a status.
SELECT 'B. ticket lines with NULL status' AS check_name,
    count(*) AS total_lines,
    count(*) - count(status) AS unclassified,
    round(10000 * unclassified / nullif(total_lines, 0)) / 100 AS pct
FROM ticket_line
