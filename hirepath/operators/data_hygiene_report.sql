-- The eight data-quality checks in their fixed order.
SELECT check_name, n FROM (
SELECT 0 AS ord, * FROM (SELECT 'missing_owner' AS check_name, CAST(count(*) FILTER (WHERE (owner IS NULL OR trim(owner) = '')) AS BIGINT) AS n FROM candidates)
UNION ALL
SELECT 1 AS ord, * FROM (SELECT 'missing_target_role' AS check_name, CAST(count(*) FILTER (WHERE (target_role IS NULL OR trim(target_role) = '')) AS BIGINT) AS n FROM candidates)
UNION ALL
SELECT 2 AS ord, * FROM (SELECT 'missing_current_stage' AS check_name, CAST(count(*) FILTER (WHERE (current_stage IS NULL OR trim(current_stage) = '')) AS BIGINT) AS n FROM candidates)
UNION ALL
SELECT 3 AS ord, * FROM (SELECT 'duplicate_candidates' AS check_name, CAST(count(*) AS BIGINT) AS n FROM (SELECT 1 FROM candidates GROUP BY full_name, current_company, target_role HAVING count(*) > 1))
UNION ALL
SELECT 4 AS ord, * FROM (SELECT 'invalid_stage_labels' AS check_name, CAST(count(*) FILTER (WHERE stage_name NOT IN ('Sourced','Contacted','Recruiter Screen','Hiring Manager','Panel','Offer','Hired','Rejected','Withdrawn')) AS BIGINT) AS n FROM (SELECT DISTINCT * FROM stage_events))
UNION ALL
SELECT 5 AS ord, * FROM (SELECT 'stage_date_issues_exited_le_entered' AS check_name, CAST(count(*) FILTER (WHERE
    (entered_stage_at IS NOT NULL AND entered_stage_at <> '') AND (exited_stage_at IS NOT NULL AND exited_stage_at <> '') AND stage_name NOT IN ('Hired', 'Rejected', 'Withdrawn')
    AND CASE WHEN regexp_full_match(exited_stage_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}') THEN try_strptime(exited_stage_at, '%Y-%m-%dT%H:%M:%S') END <= CASE WHEN regexp_full_match(entered_stage_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}') THEN try_strptime(entered_stage_at, '%Y-%m-%dT%H:%M:%S') END) AS BIGINT) AS n
FROM (SELECT DISTINCT * FROM stage_events))
UNION ALL
SELECT 6 AS ord, * FROM (SELECT 'hired_without_offer' AS check_name, CAST(count(*) AS BIGINT) AS n
FROM (SELECT DISTINCT candidate_id FROM stage_events WHERE stage_name = 'Hired') h
WHERE NOT EXISTS (SELECT 1 FROM stage_events o WHERE o.candidate_id = h.candidate_id AND o.stage_name = 'Offer'))
UNION ALL
SELECT 7 AS ord, * FROM (SELECT 'panel_without_scorecard' AS check_name, CAST(count(*) AS BIGINT) AS n
FROM (SELECT DISTINCT candidate_id FROM stage_events WHERE stage_name = 'Panel') p
WHERE NOT EXISTS (SELECT 1 FROM scorecards s WHERE s.candidate_id = p.candidate_id))
) ORDER BY ord
