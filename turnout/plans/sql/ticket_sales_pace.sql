-- Each match's live tickets by days before kick-off, with its own and earlier totals by then.
-- uses: fixtures, time_texts
WITH daily AS (
    SELECT product_id, fixture_number,
        (kickoff.moment::DATE - paid.moment::DATE)::INTEGER AS days_before, count(*) AS tickets
    FROM ticket_line l
    JOIN fixtures USING (product_id)
    LEFT JOIN ticket_transaction USING (transaction_id)
    LEFT JOIN time_texts kickoff ON kickoff.raw = product_date
    LEFT JOIN time_texts paid ON paid.raw = payment_date
    WHERE l.status = 1
    GROUP BY ALL
)
SELECT d.product_id, d.days_before, d.tickets,
    sum(if(e.product_id = d.product_id, e.tickets, NULL))::BIGINT AS tickets_so_far,
    (sum(e.tickets) - tickets_so_far)::DOUBLE / nullif(d.fixture_number - 1, 0)
        AS earlier_fixtures_mean
FROM daily d
LEFT JOIN daily e ON e.fixture_number <= d.fixture_number AND e.days_before >= d.days_before
GROUP BY d.product_id, d.days_before, d.tickets, d.fixture_number
