-- The labelled lines of known products.
-- uses: labelled_lines
SELECT ticket_line_id, transaction_id, product_id, p.product_type, product_name, purchaser_fan_id,
    ticket_identifier, price, category, status_label
FROM labelled_lines JOIN product_catalogue p USING (product_id)
