-- Payment dates without padding or placeholders.
-- uses: scrubbed_times
SELECT record_id AS transaction_id, raw_time AS payment_date, scrubbed_time
FROM scrubbed_times
WHERE table_name = 'ticket_transaction'
