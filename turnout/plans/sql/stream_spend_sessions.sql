-- Each fan's purchases, split wherever more than 20 minutes pass.
-- uses: purchases
WITH paused AS (
    SELECT *, moment > lag(moment) OVER (PARTITION BY fan_id ORDER BY moment) + INTERVAL 20 MINUTE
        AS follows_pause
    FROM purchases
    WHERE fan_id IS NOT NULL AND moment IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (follows_pause) OVER (PARTITION BY fan_id ORDER BY moment) AS pauses
    FROM paused
)
SELECT fan_id, min(moment) AS started_at, max(moment) AS ended_at,
    count(*) AS purchases, sum(cents)::BIGINT AS spend_cents
FROM numbered
GROUP BY fan_id, pauses
