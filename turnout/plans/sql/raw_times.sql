-- Every free-text time of the payments, scans, till events and transfers.
SELECT 'ticket_transaction' AS table_name, transaction_id AS record_id, payment_date AS raw
FROM ticket_transaction
UNION ALL SELECT 'access_scan', scan_id, scanned_at FROM access_scan
UNION ALL SELECT 'cashless_transaction', cashless_id, occurred_at FROM cashless_transaction
UNION ALL SELECT 'ticket_transfer', ticket_line_id, transferred_at FROM ticket_transfer
