-- For every holder and match: whether a seat of theirs was scanned, and whether they came.
-- uses: holders, fixtures, fan_attendance
SELECT h.fan_id, f.product_id, f.fixture_number, f.recency,
    EXISTS (
        SELECT 1 FROM season_holders seat JOIN access_scan s USING (ticket_identifier)
        WHERE seat.fan_id = h.fan_id AND s.product_id = f.product_id
    ) AS seat_used,
    EXISTS (
        SELECT 1 FROM fan_attendance a WHERE a.fan_id = h.fan_id AND a.product_id = f.product_id
    ) AS came
FROM holders h, fixtures f
