-- Each line's status as a code and in words.
-- uses: labelled_lines
SELECT ticket_line_id, status, status_label FROM labelled_lines
