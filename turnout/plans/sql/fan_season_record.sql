-- Each fan's tickets, attendance, spend and rank by season value.
-- uses: labelled_lines, fixtures, fan_attendance, attribute_cashless
WITH sold AS (
    SELECT purchaser_fan_id, status, cents, p.product_type
    FROM labelled_lines JOIN product_catalogue p USING (product_id)
),
records AS (
    SELECT f.fan_id,
        bool_or(product_type = 'SeasonTicket') IS TRUE AS is_holder,
        count(product_type) AS tickets_bought,
        coalesce(sum(cents) FILTER (status = 1), 0)::BIGINT AS live_cents,
        coalesce(sum(cents) FILTER (status IS NULL), 0)::BIGINT AS unclassified_cents,
        (
            SELECT count(*) FROM fan_attendance a JOIN fixtures USING (product_id)
            WHERE a.fan_id = f.fan_id
        ) AS fixtures_attended,
        (
            SELECT coalesce(sum(spend_cents), 0)::BIGINT FROM attribute_cashless c
            WHERE c.fan_id = f.fan_id
        ) AS cashless_cents
    FROM fan f LEFT JOIN sold ON purchaser_fan_id = f.fan_id
    GROUP BY 1
)
SELECT *, live_cents + cashless_cents AS season_value_cents,
    rank() OVER (ORDER BY live_cents + cashless_cents DESC) AS value_rank
FROM records
