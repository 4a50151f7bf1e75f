-- Every figure of the four stages.
-- uses: load_estate, defect_audit_report, build_resolved_layer
-- uses: segment_impact, unattributable_in_window
SELECT 'audit' AS stage, check_name AS section, dimension, metric, value FROM defect_audit_report
UNION ALL SELECT 'resolve', section, NULL, metric, value FROM build_resolved_layer
UNION ALL SELECT 'load', 'counts', NULL, metric, value
FROM load_estate UNPIVOT (value FOR metric IN (COLUMNS(*)))
UNION ALL SELECT 'segment', 'fixable', NULL, metric, value
FROM segment_impact UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(*)))
UNION ALL SELECT 'segment', 'unfixable', NULL, metric, value
FROM unattributable_in_window UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(*)))
