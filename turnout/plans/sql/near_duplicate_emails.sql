-- Pairs of addresses that agree before and after one spot, where each has a character or none.
-- uses: duplicate_fan_accounts
WITH spots AS (
    SELECT fan_id, address, left(address, spot) AS head, substr(address, spot + width + 1) AS tail
    FROM (
        SELECT fan_id, address, unnest(range(length(address) + 1)) AS spot
        FROM duplicate_fan_accounts
        WHERE fan_id = master_fan_id
    ), (VALUES (0), (1)) AS widths(width)
)
SELECT DISTINCT a.fan_id AS fan_id_a, b.fan_id AS fan_id_b,
    a.address AS address_a, b.address AS address_b
FROM spots a JOIN spots b USING (head, tail)
WHERE a.fan_id < b.fan_id
