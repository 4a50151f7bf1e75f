-- The matches, numbered from the start of the season and from its end.
SELECT *,
    row_number() OVER (ORDER BY product_date, product_id)::INTEGER AS fixture_number,
    row_number() OVER (ORDER BY product_date DESC, product_id DESC)::INTEGER AS recency
FROM product_catalogue
WHERE product_type = 'Match'
