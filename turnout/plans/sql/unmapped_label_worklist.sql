-- Unmapped labels with the nearest known spelling within two edits.
-- uses: labelled_lines, category_spellings
WITH missed AS (
    SELECT label, count(*) AS line_count
    FROM labelled_lines
    WHERE category = 'Unmapped' AND label IS NOT NULL
    GROUP BY label
),
-- DuckDB counts edits in bytes. No spelling holds a '#', so it stands in for any wider character.
narrowed AS (SELECT *, regexp_replace(label, '[^\x00-\x7F]', '#', 'g') AS narrow FROM missed)
SELECT label, line_count, spelling AS nearest_spelling,
    levenshtein(narrow, spelling)::INTEGER AS edits,
    category AS suggested_category
FROM narrowed LEFT JOIN category_spellings ON levenshtein(narrow, spelling) <= 2
QUALIFY row_number() OVER (PARTITION BY label ORDER BY edits, spelling) = 1
