-- Violations of the key, required-field and uniqueness rules.
WITH keyed(table_name, keys) AS (
    SELECT 'product_catalogue', list(product_id) FROM product_catalogue
    UNION ALL SELECT 'fan', list(fan_id) FROM fan
    UNION ALL SELECT 'ticket_transaction', list(transaction_id) FROM ticket_transaction
    UNION ALL SELECT 'ticket_line', list(ticket_line_id) FROM ticket_line
    UNION ALL SELECT 'access_scan', list(scan_id) FROM access_scan
    UNION ALL SELECT 'cashless_transaction', list(cashless_id) FROM cashless_transaction
),
must_differ(table_name, rule, items) AS (
    SELECT table_name, 'key_unique', keys::VARCHAR[] FROM keyed
    UNION ALL SELECT 'ticket_line', 'identifier_unique', list(ticket_identifier) FROM ticket_line
    UNION ALL SELECT 'ticket_transfer', 'whole_transfer_unique', list(ticket_line_id::VARCHAR)
    FROM ticket_transfer WHERE product_id IS NULL
    UNION ALL
    SELECT 'ticket_transfer', 'seat_share_unique', list(ticket_line_id || ' ' || product_id)
    FROM ticket_transfer
)
SELECT table_name, rule,
    coalesce(len([n FOR n IN map_values(list_histogram(items)) IF n > 1]), 0) AS violations
FROM must_differ
UNION ALL SELECT table_name, 'key_not_null', coalesce(len(keys) - list_count(keys), 0) FROM keyed
UNION ALL SELECT 'product_catalogue', 'product_name_not_null', count(*) - count(product_name)
FROM product_catalogue
UNION ALL SELECT 'product_catalogue', 'product_type_not_null', count(*) - count(product_type)
FROM product_catalogue
UNION ALL SELECT 'product_catalogue', 'product_date_not_null', count(*) - count(product_date)
FROM product_catalogue
