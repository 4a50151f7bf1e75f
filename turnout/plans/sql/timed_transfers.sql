-- Transfers that name a recipient, with their wall-clock time.
-- uses: time_texts
SELECT x.*, t.moment
FROM ticket_transfer x LEFT JOIN time_texts t ON t.raw = x.transferred_at
WHERE x.to_fan_id IS NOT NULL
