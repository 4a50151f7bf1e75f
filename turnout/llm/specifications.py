"""Reference implementations of selected corpus jobs in plain DuckDB SQL.

The queries favour obvious correctness over speed, and the tests compare the jobs' output against
them. They read the ``documents`` and ``pages`` tables.
"""

REPEATED_LINE_REMOVAL_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS position
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
),
windows AS (
    SELECT doc_id, position AS first, lead(position, 2) OVER in_text AS last,
        [line, lead(line) OVER in_text, lead(line, 2) OVER in_text] AS content
    FROM lines
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
    WINDOW in_text AS (PARTITION BY doc_id ORDER BY position)
),
repeats AS (
    FROM windows
    WHERE last IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, first) > 1
),
covered AS (
    SELECT DISTINCT doc_id, unnest(range(first, last + 1)) AS position, true AS goes FROM repeats
)
SELECT doc_id,
    coalesce(
        string_agg(line, chr(10) ORDER BY position) FILTER (goes IS NULL),
        if(count(line) > 0, '', NULL)
    ) AS text,
    count(line) AS n_lines,
    count(goes) AS n_removed_lines
FROM documents LEFT JOIN lines USING (doc_id) LEFT JOIN covered USING (doc_id, position)
GROUP BY doc_id
"""

WARC_RECORDS_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, sha1(payload) AS hex,
        max(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages
)
SELECT page_id,
    strlen(payload) AS payload_bytes,
    array_to_string(
        [
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
                1 + (('0x' || substr(hex, 1 + i // 4 * 5, 5))::INTEGER >> (15 - i % 4 * 5)) % 32
            ]
            FOR i IN range(32)
        ],
        ''
    ) AS payload_digest,
    if(page_id = original, 'response', 'revisit') AS record_type,
    nullif(original, page_id) AS refers_to
FROM payloads
"""
