-- Payment dates that a plain date cast loses.
-- uses: time_texts
SELECT 'D. payment dates failing a naive cast' AS check_name,
    count(*) AS total_transactions,
    count(*) FILTER (is_castable IS NOT TRUE) AS uncastable,
    round(10000 * uncastable / nullif(total_transactions, 0)) / 100 AS pct
FROM ticket_transaction LEFT JOIN time_texts ON raw = payment_date
