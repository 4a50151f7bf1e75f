-- Payment dates by how they were read.
-- uses: time_texts
SELECT count(*) AS total,
    count(moment) AS parsed,
    count(*) FILTER (encoding = 'zero_date') AS zero_dates,
    count(*) FILTER (encoding = 'unparsed' OR payment_date IS NULL) AS unparsed
FROM ticket_transaction LEFT JOIN time_texts ON raw = payment_date
