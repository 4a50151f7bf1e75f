-- Pairs of different fans between whom a ticket moved, in both directions.
SELECT from_fan_id AS fan_id, to_fan_id AS contact FROM ticket_transfer WHERE fan_id <> contact
UNION
SELECT to_fan_id AS fan_id, from_fan_id AS contact FROM ticket_transfer WHERE fan_id <> contact
