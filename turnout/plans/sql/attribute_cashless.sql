-- Each till event with its fan, or the reason why it has none.
WITH claimed AS (
    SELECT *,
        try_cast(regexp_extract(order_reference, '^o_(\d{1,18})_\d{1,18}$', 1) AS BIGINT) AS number
    FROM cashless_transaction
)
SELECT cashless_id, product_id, fan_id,
    CASE
        WHEN fan_id IS NOT NULL THEN 'resolved'
        WHEN number IS NOT NULL THEN 'unattributable_unknown_fan'
        WHEN order_reference IS NOT NULL THEN 'unattributable_malformed_reference'
        ELSE 'unattributable_no_reference'
    END AS attribution,
    CASE WHEN status = 'V' AND action = 'withdraw' THEN value_cents END AS spend_cents
FROM claimed LEFT JOIN fan ON fan_id = number
