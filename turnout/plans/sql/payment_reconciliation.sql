-- Each payment against its lines.
-- uses: labelled_lines
SELECT coalesce(t.transaction_id, l.transaction_id) AS transaction_id,
    max(try_cast(round(t.price * 100) AS BIGINT)) AS paid_cents,
    count(ticket_line_id) AS line_count,
    coalesce(sum(cents), 0)::BIGINT AS line_cents,
    CASE
        WHEN count(t.transaction_id) = 0 THEN 'no_payment'
        WHEN line_count = 0 THEN 'no_lines'
        WHEN paid_cents IS NULL OR count(cents) <> line_count THEN 'price_missing'
        WHEN paid_cents = line_cents THEN 'balanced'
        ELSE 'mismatch'
    END AS outcome
FROM ticket_transaction t FULL JOIN labelled_lines l ON l.transaction_id = t.transaction_id
GROUP BY 1
