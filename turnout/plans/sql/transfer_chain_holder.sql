-- Each ticket followed from its buyer. Whoever holds it for the nth time uses their nth hand-over.
-- uses: timed_transfers
WITH RECURSIVE hand_overs AS (
    SELECT *, row_number() OVER (
        PARTITION BY ticket_line_id, from_fan_id ORDER BY moment NULLS FIRST, to_fan_id
    ) AS turn
    FROM (
        SELECT DISTINCT ticket_line_id, from_fan_id, to_fan_id, moment
        FROM timed_transfers
        WHERE product_id IS NULL AND from_fan_id IS NOT NULL
    )
),
walk(ticket_line_id, purchaser_fan_id, holder, givers) AS (
    SELECT ticket_line_id, purchaser_fan_id, purchaser_fan_id, []::BIGINT[] FROM ticket_line
    UNION ALL
    SELECT w.ticket_line_id, w.purchaser_fan_id, h.to_fan_id, list_append(w.givers, w.holder)
    FROM walk w
    JOIN hand_overs h ON h.ticket_line_id = w.ticket_line_id AND h.from_fan_id = w.holder
    WHERE h.turn = 1 + len([giver FOR giver IN w.givers IF giver = w.holder])
)
SELECT ticket_line_id, purchaser_fan_id,
    arg_max(holder, len(givers)) AS final_fan_id,
    max(len(givers)) AS hops,
    recorded - hops AS unused_transfers
FROM walk
JOIN (SELECT ticket_line_id, count(*) AS recorded FROM hand_overs GROUP BY 1) USING (ticket_line_id)
GROUP BY ticket_line_id, purchaser_fan_id, recorded
