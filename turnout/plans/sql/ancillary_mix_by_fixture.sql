-- Each match's own sales and those of all products that carry its name.
-- uses: fixtures, labelled_lines
SELECT f.product_id,
    count(*) FILTER (l.product_id = f.product_id) AS match_lines,
    count(l.product_id) AS named_lines,
    coalesce(sum(cents) FILTER (l.product_id = f.product_id), 0)::BIGINT AS match_cents,
    coalesce(sum(cents), 0)::BIGINT AS named_cents,
    round(10000 * (named_lines - match_lines) / nullif(match_lines, 0)) / 100 AS pct_overstated
FROM fixtures f
JOIN product_catalogue p ON contains(p.product_name, f.product_name)
LEFT JOIN labelled_lines l ON l.product_id = p.product_id
GROUP BY 1
