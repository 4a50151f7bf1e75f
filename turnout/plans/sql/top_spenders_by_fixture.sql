-- The ten highest spenders at each match.
-- uses: visit_spend
SELECT product_id,
    row_number() OVER (PARTITION BY product_id ORDER BY spend_cents DESC, fan_id)::INTEGER AS place,
    fan_id, purchases, spend_cents, attended
FROM visit_spend
QUALIFY place <= 10
