-- Known fans' purchases per match, and whether the turnstiles saw them there.
-- uses: purchases, fixtures, fan_attendance
SELECT fan_id, product_id, recency, count(*) AS purchases, sum(cents)::BIGINT AS spend_cents,
    count(a.fan_id) > 0 AS attended
FROM purchases
JOIN fixtures USING (product_id)
LEFT JOIN fan_attendance a USING (fan_id, product_id)
WHERE fan_id IS NOT NULL
GROUP BY 1, 2, 3
