-- The ticket lines after every valid change has been applied, newest last.
WITH versions AS (
    FROM ticket_line
    UNION ALL BY NAME
    FROM ticket_line_change WHERE ticket_line_id IS NOT NULL AND change_type IN ('upsert', 'delete')
)
SELECT * EXCLUDE (change_id, changed_at, change_type), change_id AS last_change_id
FROM versions
QUALIFY change_type IS DISTINCT FROM 'delete' AND 1 = row_number() OVER (
    PARTITION BY ticket_line_id ORDER BY changed_at DESC NULLS LAST, change_id DESC
)
