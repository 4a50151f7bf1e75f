-- The size of each table, and the number of fixtures.
SELECT
    (SELECT count(*) FROM ticket_line) AS ticket_lines,
    (SELECT count(*) FROM access_scan) AS scans,
    (SELECT count(*) FROM cashless_transaction) AS cashless,
    (SELECT count(*) FROM product_catalogue WHERE product_type = 'Match') AS fixtures,
    (SELECT count(*) FROM ticket_transaction) AS payments,
    (SELECT count(*) FROM ticket_transfer) AS transfers,
    (SELECT count(*) FROM fan) AS fans,
    (SELECT count(*) FROM product_catalogue) AS products
