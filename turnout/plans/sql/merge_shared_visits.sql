-- True visits and the lenders of seats.
-- uses: fan_attendance
SELECT fan_id, product_id FROM fan_attendance
UNION
SELECT from_fan_id, product_id FROM ticket_transfer
WHERE from_fan_id IS NOT NULL AND product_id IS NOT NULL
