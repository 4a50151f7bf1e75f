-- Resolved rows per outcome.
-- uses: resolve_scans
SELECT resolution, count(*) AS scans FROM resolve_scans GROUP BY ALL
