-- The scrubbed and parsed times of scans, till events and transfers.
-- uses: scrubbed_times
SELECT * FROM scrubbed_times WHERE table_name <> 'ticket_transaction'
