-- Lines and money by status, per product and category.
-- uses: labelled_lines
SELECT product_id, category, p.product_type,
    count(*) FILTER (status = 1) AS live_lines,
    count(*) FILTER (status = 2) AS cancelled_lines,
    count(*) FILTER (status IS NULL) AS unclassified_lines,
    count(*) FILTER (status NOT IN (1, 2)) AS other_lines,
    coalesce(sum(cents) FILTER (status = 1), 0)::BIGINT AS live_cents,
    coalesce(sum(cents) FILTER (status IS NULL), 0)::BIGINT AS unclassified_cents,
    round(10000 * unclassified_lines / nullif(live_lines + unclassified_lines, 0)) / 100
        AS pct_hidden
FROM labelled_lines JOIN product_catalogue p USING (product_id)
GROUP BY 1, 2, 3
