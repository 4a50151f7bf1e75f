-- The successive owners of each ticket that changed hands.
-- uses: timed_transfers
WITH hand_overs AS (
    SELECT DISTINCT ticket_line_id, to_fan_id, moment
    FROM timed_transfers SEMI JOIN ticket_line USING (ticket_line_id)
    WHERE product_id IS NULL
),
steps(ticket_line_id, step, fan_id, valid_from) AS (
    SELECT ticket_line_id,
        row_number() OVER (PARTITION BY ticket_line_id ORDER BY moment NULLS FIRST, to_fan_id)::INT,
        to_fan_id, moment
    FROM hand_overs
    UNION ALL
    SELECT ticket_line_id, 0, purchaser_fan_id, NULL
    FROM ticket_line SEMI JOIN hand_overs USING (ticket_line_id)
)
SELECT *, lead(valid_from) OVER in_order AS valid_to, lead(step) OVER in_order IS NULL AS is_current
FROM steps
WINDOW in_order AS (PARTITION BY ticket_line_id ORDER BY step)
