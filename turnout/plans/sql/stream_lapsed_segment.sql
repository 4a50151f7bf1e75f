-- Every holder's window fixtures and last readable scan.
-- uses: compare_segments, timed_scans
WITH sightings AS (
    SELECT attendee_fan_id AS fan_id, max(moment) AS last_seen_at
    FROM resolve_scans JOIN timed_scans USING (scan_id)
    GROUP BY 1
)
SELECT fan_id, resolved_fixtures, in_resolved_segment, last_seen_at
FROM compare_segments LEFT JOIN sightings USING (fan_id)
