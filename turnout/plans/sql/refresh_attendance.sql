-- The difference between attendance on the given tables and a full rebuild on the corrected ones.
-- uses: fan_attendance, stream_scan_upsert, merge_ticket_line_changes
WITH owners AS (
    SELECT ticket_identifier, ticket_line_id, coalesce(to_fan_id, purchaser_fan_id) AS owner
    FROM merge_ticket_line_changes
    LEFT JOIN (FROM ticket_transfer WHERE product_id IS NULL) USING (ticket_line_id)
),
rebuilt AS (
    SELECT coalesce(to_fan_id, owner) AS fan_id, product_id
    FROM stream_scan_upsert
    JOIN owners USING (ticket_identifier)
    LEFT JOIN ticket_transfer USING (ticket_line_id, product_id)
    WHERE fan_id IS NOT NULL
)
SELECT *, 'added' AS change_type FROM (FROM rebuilt EXCEPT FROM fan_attendance)
UNION ALL
SELECT *, 'removed' FROM (FROM fan_attendance EXCEPT FROM rebuilt)
