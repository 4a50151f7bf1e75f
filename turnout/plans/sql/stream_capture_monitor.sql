-- Missing barcodes per gate and quarter hour.
-- uses: timed_scans
SELECT gate, time_bucket(INTERVAL 15 MINUTE, moment) AS window_start,
    count(*) AS scans,
    count(*) - count(ticket_identifier) AS no_identifier,
    round(10000 * no_identifier / scans) / 100 AS pct,
    no_identifier >= 5 AND 4 * no_identifier >= scans AS alert
FROM timed_scans
GROUP BY 1, 2
