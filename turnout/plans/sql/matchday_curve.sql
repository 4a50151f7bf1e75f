-- Scans and purchases per match and five minutes since kick-off.
-- uses: fixtures, timed_scans, purchases
WITH events AS (
    SELECT product_id, moment, cents FROM purchases
    UNION ALL SELECT product_id, moment, NULL FROM timed_scans
),
slots AS (
    SELECT product_id,
        floor(date_diff('second', k.moment, e.moment) / 300)::BIGINT * 5 AS slot_minute,
        count(*) - count(cents) AS scans,
        count(cents) AS purchases,
        coalesce(sum(cents), 0)::BIGINT AS spend_cents
    FROM events e
    JOIN fixtures USING (product_id)
    LEFT JOIN time_texts k ON k.raw = product_date
    GROUP BY 1, 2
)
SELECT product_id, slot_minute, scans,
    (
        SELECT sum(scans)::BIGINT FROM slots earlier
        WHERE earlier.product_id = s.product_id AND earlier.slot_minute <= s.slot_minute
    ) AS scans_so_far,
    purchases, spend_cents
FROM slots s
