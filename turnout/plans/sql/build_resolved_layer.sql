-- The control totals of the resolved layer.
-- uses: resolution_breakdown, parse_coverage
SELECT 'resolution' AS section, resolution AS metric, scans AS value FROM resolution_breakdown
UNION ALL
SELECT 'payment_dates', metric, value
FROM parse_coverage UNPIVOT (value FOR metric IN (COLUMNS(*)))
