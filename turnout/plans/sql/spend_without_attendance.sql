-- Spend at matches that the fan was not scanned into.
-- uses: visit_spend, compare_segments
SELECT fan_id, product_id, purchases, spend_cents,
    (in_resolved_segment = 1 AND recency <= 4) IS TRUE AS contradicts_segment
FROM visit_spend LEFT JOIN compare_segments USING (fan_id)
WHERE NOT attended
