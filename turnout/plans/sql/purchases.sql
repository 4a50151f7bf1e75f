-- The till events that are sales, with their fan and wall-clock time.
-- uses: attribute_cashless, time_texts
SELECT a.fan_id, a.product_id, a.spend_cents AS cents, t.moment
FROM attribute_cashless a
JOIN cashless_transaction c USING (cashless_id)
LEFT JOIN time_texts t ON t.raw = c.occurred_at
WHERE a.spend_cents IS NOT NULL
