-- Each line's typed label and category.
-- uses: labelled_lines
SELECT ticket_line_id, category_label, category FROM labelled_lines
