-- Each attendee's first scan and their purchases in the hour after it.
-- uses: resolve_scans, timed_scans, purchases
WITH entries AS (
    SELECT attendee_fan_id AS fan_id, s.product_id, min(moment) AS entered_at
    FROM resolve_scans JOIN timed_scans s USING (scan_id)
    WHERE fan_id IS NOT NULL AND s.product_id IS NOT NULL AND moment IS NOT NULL
    GROUP BY 1, 2
)
SELECT e.fan_id, e.product_id, entered_at, min(moment) AS first_purchase_at,
    count(cents) AS purchases, coalesce(sum(cents), 0)::BIGINT AS spend_cents
FROM entries e
LEFT JOIN purchases p ON p.fan_id = e.fan_id AND p.product_id = e.product_id
    AND moment BETWEEN entered_at AND entered_at + INTERVAL 60 MINUTE
GROUP BY 1, 2, 3
