-- Linked fans with the smallest id they can reach. Only a local minimum can be that id.
-- uses: sharing_links, holders
WITH RECURSIVE reach(fan_id, origin) AS (
    SELECT fan_id, fan_id FROM sharing_links GROUP BY 1 HAVING fan_id < min(contact)
    UNION
    SELECT contact, origin FROM reach JOIN sharing_links USING (fan_id) WHERE contact > origin
)
SELECT r.fan_id, circle_id,
    count(*) OVER (PARTITION BY circle_id) AS circle_size,
    count(h.fan_id) OVER (PARTITION BY circle_id) AS circle_holders
FROM (SELECT fan_id, min(origin) AS circle_id FROM reach GROUP BY 1) r
LEFT JOIN holders h ON h.fan_id = r.fan_id
