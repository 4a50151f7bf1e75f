-- Scans without a barcode at the last four fixtures.
-- uses: fixtures
SELECT count(*) - count(ticket_identifier) AS unattributable_scans_in_window,
    count(*) AS total_scans_in_window,
    round(10000 * unattributable_scans_in_window / nullif(count(*), 0)) / 100 AS pct_of_window
FROM access_scan JOIN fixtures USING (product_id)
WHERE recency <= 4
