-- Season seats with their holder.
SELECT purchaser_fan_id AS fan_id, ticket_line_id, ticket_identifier
FROM ticket_line JOIN product_catalogue p USING (product_id)
WHERE p.product_type = 'SeasonTicket' AND purchaser_fan_id IS NOT NULL
