-- Each account with the master account of its address.
WITH addressed AS (
    SELECT fan_id,
        CASE WHEN contains(email, '@') THEN
            translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
        END AS address
    FROM fan
)
SELECT *, min(fan_id) OVER person AS master_fan_id, count(*) OVER person AS accounts
FROM addressed
WINDOW person AS (PARTITION BY address, if(address IS NULL, fan_id, NULL))
