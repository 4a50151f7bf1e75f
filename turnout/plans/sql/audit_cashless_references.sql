-- Till events without an order reference.
SELECT 'E. cashless rows with no order reference' AS check_name,
    count(*) AS total_rows,
    count(*) - count(order_reference) AS unattributable,
    round(10000 * unattributable / nullif(total_rows, 0)) / 100 AS pct
FROM cashless_transaction
