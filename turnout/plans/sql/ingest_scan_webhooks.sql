-- Each delivery with its outcome and, if accepted, its typed scan.
WITH deliveries AS (
    SELECT DISTINCT delivery_id, received_at,
        -- DuckDB's parser also admits trailing commas and non-finite numbers, which JSON does not.
        CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{') AND NOT regexp_matches(
            regexp_replace(payload, '"([^"\\]|\\.)*"', '""', 'g'), ',\s*[\]}]|(?i:nan|inf)'
        ) THEN payload END AS object
    FROM scan_webhook
),
members AS (
    SELECT delivery_id, m.key,
        arg_max(m.type, m.id) AS kind,
        arg_max_null(m.value ->> '$', m.id) AS text
    FROM deliveries, json_each(object) m
    GROUP BY 1, 2
    HAVING kind <> 'NULL'
),
typed AS (
    SELECT *, CASE WHEN kind IN ('BIGINT', 'UBIGINT') THEN try_cast(text AS BIGINT) END AS number
    FROM members
),
scans AS (
    SELECT delivery_id,
        max(number) FILTER (key = 'scan_id') AS scan_id,
        max(number) FILTER (key = 'product_id') AS product_id,
        max(text) FILTER (key = 'ticket_identifier') AS ticket_identifier,
        max(text) FILTER (key = 'scanned_at') AS scanned_at,
        max(text) FILTER (key = 'gate') AS gate,
        bool_or(
            key = 'product_id' AND number IS NULL
            OR key IN ('ticket_identifier', 'scanned_at', 'gate') AND kind <> 'VARCHAR'
        ) AS is_mistyped
    FROM typed
    GROUP BY 1
),
rated AS (
    SELECT delivery_id, received_at,
        CASE
            WHEN object IS NULL THEN 'rejected_not_json'
            WHEN scan_id IS NULL THEN 'rejected_no_scan_id'
            WHEN is_mistyped THEN 'rejected_bad_field'
            WHEN ticket_identifier IS NULL THEN 'accepted_no_identifier'
            ELSE 'accepted'
        END AS outcome
    FROM deliveries LEFT JOIN scans USING (delivery_id)
)
SELECT j.*, scan_id, product_id, ticket_identifier, scanned_at, gate
FROM rated j
LEFT JOIN scans s ON s.delivery_id = j.delivery_id AND starts_with(outcome, 'accepted')
