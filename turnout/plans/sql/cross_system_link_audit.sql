-- Null and dangling values of each column that points at another table.
WITH pointing(table_name, column_name, target, items) AS (
    SELECT 'ticket_line', 'product_id', 'product', list(product_id::VARCHAR) FROM ticket_line
    UNION ALL SELECT 'ticket_transfer', 'product_id', 'product', list(product_id::VARCHAR)
    FROM ticket_transfer
    UNION ALL SELECT 'access_scan', 'product_id', 'product', list(product_id::VARCHAR)
    FROM access_scan
    UNION ALL SELECT 'cashless_transaction', 'product_id', 'product', list(product_id::VARCHAR)
    FROM cashless_transaction
    UNION ALL SELECT 'ticket_line', 'purchaser_fan_id', 'fan', list(purchaser_fan_id::VARCHAR)
    FROM ticket_line
    UNION ALL SELECT 'ticket_transfer', 'from_fan_id', 'fan', list(from_fan_id::VARCHAR)
    FROM ticket_transfer
    UNION ALL SELECT 'ticket_transfer', 'to_fan_id', 'fan', list(to_fan_id::VARCHAR)
    FROM ticket_transfer
    UNION ALL SELECT 'ticket_line', 'transaction_id', 'payment', list(transaction_id::VARCHAR)
    FROM ticket_line
    UNION ALL SELECT 'ticket_transfer', 'ticket_line_id', 'line', list(ticket_line_id::VARCHAR)
    FROM ticket_transfer
    UNION ALL SELECT 'access_scan', 'ticket_identifier', 'barcode', list(ticket_identifier)
    FROM access_scan
),
known(target, item) AS (
    SELECT 'product', product_id::VARCHAR FROM product_catalogue
    UNION SELECT 'fan', fan_id::VARCHAR FROM fan
    UNION SELECT 'payment', transaction_id::VARCHAR FROM ticket_transaction
    UNION SELECT 'line', ticket_line_id::VARCHAR FROM ticket_line
    UNION SELECT 'barcode', ticket_identifier FROM ticket_line
),
orphans AS (
    SELECT table_name, column_name, count(item) AS uses, count(DISTINCT item) AS different
    FROM (SELECT table_name, column_name, target, unnest(items) AS item FROM pointing)
    ANTI JOIN known USING (target, item)
    GROUP BY ALL
)
SELECT table_name, column_name,
    coalesce(len(items), 0) AS total_rows,
    coalesce(len(items) - list_count(items), 0) AS null_rows,
    coalesce(uses, 0) AS orphan_rows,
    coalesce(different, 0) AS orphan_values
FROM pointing LEFT JOIN orphans USING (table_name, column_name)
