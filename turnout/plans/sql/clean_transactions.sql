-- Payments with their wall-clock time.
-- uses: time_texts
SELECT transaction_id, status, price, payment_date AS raw_date, moment AS payment_at
FROM ticket_transaction LEFT JOIN time_texts ON raw = payment_date
