-- Transfers by scope.
SELECT 'G. transfers and seat shares' AS check_name,
    count(*) - count(product_id) AS whole_ticket_transfers,
    count(product_id) AS single_fixture_seat_shares,
    count(*) AS total
FROM ticket_transfer
