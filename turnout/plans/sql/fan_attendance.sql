-- Each attendee once per scanned product.
-- uses: resolve_scans
SELECT attendee_fan_id AS fan_id, product_id
FROM resolve_scans
GROUP BY 1, 2
HAVING fan_id IS NOT NULL
