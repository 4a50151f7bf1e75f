-- Every ticket line with its label as compared, its category, status label and price in cents.
-- uses: category_spellings
WITH keyed AS (
    SELECT *, translate(
        trim(category_label, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'
    ) AS label
    FROM ticket_line
),
statuses(code, word) AS (VALUES (1, 'live'), (2, 'cancelled'), (NULL, 'unclassified'))
SELECT keyed.*,
    coalesce(category, 'Unmapped') AS category,
    coalesce(word, 'other') AS status_label,
    try_cast(round(price * 100) AS BIGINT) AS cents
FROM keyed
LEFT JOIN category_spellings ON spelling = label
LEFT JOIN statuses ON code IS NOT DISTINCT FROM status
