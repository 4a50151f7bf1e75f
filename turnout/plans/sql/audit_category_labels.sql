-- Typed labels against real categories.
SELECT 'C. distinct category labels vs real categories' AS check_name,
    (SELECT count(category_label) FROM (SELECT DISTINCT category_label FROM ticket_line))
        AS labels_in_data,
    (SELECT count(category_canonical) FROM (SELECT DISTINCT category_canonical FROM ticket_line))
        AS actual_categories
