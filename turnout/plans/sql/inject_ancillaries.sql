-- The catalogue with a parking and a voucher product added for each match.
-- uses: fixtures
SELECT product_id, product_name, product_type, product_date FROM product_catalogue
UNION ALL
SELECT product_id + step, kind || ' ' || product_name, kind, product_date
FROM fixtures, (VALUES ('Parking', 1), ('Voucher', 2)) AS ancillaries(kind, step)
