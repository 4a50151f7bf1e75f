-- Till events with a reference and a readable time that equal an earlier one but for the id.
-- uses: time_texts
SELECT cashless_id,
    min(cashless_id) OVER (
        PARTITION BY product_id, order_reference, status, action, value_cents, occurred_at
    ) AS first_cashless_id,
    product_id, order_reference,
    CASE WHEN status = 'V' AND action = 'withdraw' THEN value_cents END AS overstated_cents
FROM cashless_transaction JOIN time_texts ON raw = occurred_at
WHERE order_reference IS NOT NULL AND moment IS NOT NULL
QUALIFY cashless_id > first_cashless_id
