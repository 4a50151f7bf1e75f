-- Each distinct time text with its wall-clock time, its encoding and whether a date cast keeps it.
-- uses: raw_times
WITH texts AS (
    SELECT raw, trim(replace(raw, chr(160), ' '), ' ') AS text
    FROM (SELECT raw FROM raw_times UNION SELECT product_date FROM product_catalogue)
    WHERE raw IS NOT NULL
),
shaped AS (
    SELECT *,
        '\d{4}-\d\d-\d\d' AS date,
        '([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?' AS clock,
        CASE
            WHEN text SIMILAR TO date || ' ' || clock || '(Z|[+-]\d\d:\d\d)?' THEN 'date_space_time'
            WHEN text SIMILAR TO date || 'T' || clock || 'Z' THEN 'iso_z'
            WHEN text SIMILAR TO date || 'T' || clock || '\+\d\d:\d\d' THEN 'iso_offset'
            WHEN text SIMILAR TO '\d\d/\d\d/\d{4}( ' || clock || ')?' THEN 'day_first'
            WHEN text SIMILAR TO date || 'T([01]\d|2[0-3]):[0-5]\d' THEN 'iso_minutes'
        END AS shape
    FROM texts
),
timed AS (
    SELECT raw, shape,
        try_strptime(left(text, 10), ['%Y-%m-%d', '%d/%m/%Y']) AS day,
        coalesce(nullif(regexp_extract(text, '\d\d:\d\d(:\d\d)?'), ''), '00:00') AS time_of_day,
        CASE WHEN shape IS NOT NULL AND year(day) > 0
            THEN day::DATE + try_cast(time_of_day AS TIME)
        END AS moment
    FROM shaped
)
SELECT raw, moment,
    CASE
        WHEN moment IS NOT NULL THEN shape
        WHEN starts_with(raw, '0000-00-00') THEN 'zero_date'
        ELSE 'unparsed'
    END AS encoding,
    regexp_matches(raw, '^\d{4}-\d\d-\d\d($|[ T])')
        AND coalesce(year(try_strptime(left(raw, 10), '%Y-%m-%d')) > 0, false) AS is_castable
FROM timed
