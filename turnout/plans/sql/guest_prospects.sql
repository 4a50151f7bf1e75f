-- Non-holders who came on other people's tickets.
-- uses: fixtures, resolve_scans, holders
WITH visits AS (
    SELECT DISTINCT attendee_fan_id AS fan_id, purchaser_fan_id AS host, product_id
    FROM resolve_scans SEMI JOIN fixtures USING (product_id)
),
main_hosts AS (
    SELECT fan_id, host AS main_host_fan_id
    FROM visits
    WHERE host <> fan_id
    GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY fan_id ORDER BY count(*) DESC, host) = 1
)
SELECT fan_id,
    count(DISTINCT product_id) FILTER (host <> fan_id) AS borrowed_fixtures,
    count(DISTINCT product_id) FILTER (host = fan_id) AS own_fixtures,
    count(DISTINCT host) FILTER (host <> fan_id) AS hosts,
    main_host_fan_id
FROM visits JOIN main_hosts USING (fan_id) ANTI JOIN holders USING (fan_id)
GROUP BY fan_id, main_host_fan_id
