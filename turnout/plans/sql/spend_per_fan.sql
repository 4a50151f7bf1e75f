-- Purchases per fan, and of nobody.
-- uses: purchases
SELECT fan_id, count(*) AS purchases, sum(cents)::BIGINT AS spend_cents,
    count(DISTINCT product_id) AS fixtures,
    min(moment) AS first_purchase_at, max(moment) AS last_purchase_at
FROM purchases
GROUP BY 1
