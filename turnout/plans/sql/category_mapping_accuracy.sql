-- Hand-checked lines by true and mapped category.
-- uses: labelled_lines
SELECT category_canonical, category,
    count(*) AS line_count,
    count(DISTINCT category_label) AS raw_labels,
    round(10000 * count(*) / sum(count(*)) OVER (PARTITION BY category_canonical)) / 100
        AS pct_of_true_category,
    category = category_canonical AS is_correct
FROM labelled_lines
WHERE category_canonical IS NOT NULL
GROUP BY 1, 2
