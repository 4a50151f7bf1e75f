-- All seven checks in long form.
-- uses: audit_scan_identifiers, audit_line_status, audit_category_labels, audit_payment_dates
-- uses: audit_cashless_references, audit_transfers
WITH checks(figures) AS (
    SELECT to_json(a) FROM audit_scan_identifiers a
    UNION ALL SELECT to_json(b) FROM audit_line_status b
    UNION ALL SELECT to_json(c) FROM audit_category_labels c
    UNION ALL SELECT to_json(d) FROM audit_payment_dates d
    UNION ALL SELECT to_json(e) FROM audit_cashless_references e
    UNION ALL SELECT to_json(g) FROM audit_transfers g
)
SELECT figures ->> 'check_name' AS check_name, NULL AS dimension, metric,
    try_cast(figures ->> metric AS DOUBLE) AS value
FROM (SELECT *, unnest(json_keys(figures)) AS metric FROM checks)
WHERE metric <> 'check_name'
UNION ALL
SELECT 'F. catalogue composition', product_type, 'products', count(*)
FROM product_catalogue GROUP BY ALL
