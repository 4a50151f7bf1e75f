-- Scans with their wall-clock time.
-- uses: time_texts
SELECT s.*, t.moment FROM access_scan s LEFT JOIN time_texts t ON t.raw = s.scanned_at
