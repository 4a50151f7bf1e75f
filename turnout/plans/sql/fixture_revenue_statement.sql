-- Every live ticket and till purchase booked to one match, or to the remainder.
-- uses: fixtures, attribute_cashless
WITH sold AS (
    SELECT product_id, coalesce(p.product_type, '') AS kind, p.product_name AS sold_name,
        try_cast(round(price * 100) AS BIGINT) AS cents
    FROM ticket_line LEFT JOIN product_catalogue p USING (product_id)
    WHERE status = 1
),
season AS (
    SELECT coalesce(sum(cents), 0) AS whole, (SELECT count(*) FROM fixtures) AS matches
    FROM sold WHERE kind = 'SeasonTicket'
),
bookings (product_id, source, cents) AS (
    SELECT product_id, 'match', cents FROM sold WHERE kind = 'Match'
    UNION ALL SELECT product_id, 'season', whole // matches FROM fixtures, season
    UNION ALL SELECT NULL, 'season', if(matches = 0, whole, whole % matches) FROM season
    UNION ALL
    SELECT (
        SELECT if(count(*) = 1, min(f.product_id), NULL)
        FROM fixtures f WHERE contains(sold_name, f.product_name)
    ), 'ancillary', cents
    FROM sold WHERE kind NOT IN ('Match', 'SeasonTicket')
    UNION ALL
    SELECT f.product_id, if(fan_id IS NULL, 'untraced till', 'till'), spend_cents
    FROM attribute_cashless a LEFT JOIN fixtures f ON f.product_id = a.product_id
)
SELECT product_id,
    coalesce(sum(cents) FILTER (source = 'match'), 0)::BIGINT AS match_cents,
    coalesce(sum(cents) FILTER (source = 'season'), 0)::BIGINT AS season_cents,
    coalesce(sum(cents) FILTER (source = 'ancillary'), 0)::BIGINT AS ancillary_cents,
    coalesce(sum(cents) FILTER (source LIKE '%till'), 0)::BIGINT AS till_cents,
    coalesce(sum(cents) FILTER (source = 'untraced till'), 0)::BIGINT AS unattributed_till_cents,
    coalesce(sum(cents), 0)::BIGINT AS total_cents
FROM bookings
GROUP BY 1
