-- A load keeps every row, so the stored sizes are those of the delivery.
-- uses: load_summary
SELECT * FROM load_summary
