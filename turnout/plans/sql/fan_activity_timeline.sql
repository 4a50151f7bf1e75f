-- Each fan's distinct events from all systems, numbered in order of time.
-- uses: time_texts, resolve_scans, attribute_cashless
WITH happenings (fan_id, activity, record_id, product_id, raw) AS (
    SELECT purchaser_fan_id, 'ticket_bought', ticket_line_id, product_id, payment_date
    FROM ticket_line LEFT JOIN ticket_transaction USING (transaction_id)
    UNION ALL
    SELECT from_fan_id, 'ticket_given', ticket_line_id, product_id, transferred_at
    FROM ticket_transfer
    UNION ALL
    SELECT to_fan_id, 'ticket_received', ticket_line_id, product_id, transferred_at
    FROM ticket_transfer
    UNION ALL
    SELECT attendee_fan_id, 'entry', scan_id, s.product_id, scanned_at
    FROM resolve_scans JOIN access_scan s USING (scan_id)
    UNION ALL
    SELECT fan_id, 'till_purchase', cashless_id, c.product_id, occurred_at
    FROM attribute_cashless JOIN cashless_transaction c USING (cashless_id)
    WHERE spend_cents IS NOT NULL
),
timed_events AS (
    SELECT DISTINCT fan_id, activity, record_id, product_id, moment AS event_at
    FROM happenings LEFT JOIN time_texts USING (raw)
    WHERE fan_id IS NOT NULL
)
SELECT fan_id,
    row_number() OVER (
        PARTITION BY fan_id
        ORDER BY event_at NULLS FIRST, activity, record_id NULLS FIRST, product_id NULLS FIRST
    ) AS event_number,
    activity, record_id, product_id, event_at
FROM timed_events
