-- Data-quality check stage_date_issues_exited_le_entered.
SELECT 'stage_date_issues_exited_le_entered' AS check_name, CAST(count(*) FILTER (WHERE
    (entered_stage_at IS NOT NULL AND entered_stage_at <> '') AND (exited_stage_at IS NOT NULL AND exited_stage_at <> '') AND stage_name NOT IN ('Hired', 'Rejected', 'Withdrawn')
    AND CASE WHEN regexp_full_match(exited_stage_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}') THEN try_strptime(exited_stage_at, '%Y-%m-%dT%H:%M:%S') END <= CASE WHEN regexp_full_match(entered_stage_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}') THEN try_strptime(entered_stage_at, '%Y-%m-%dT%H:%M:%S') END) AS BIGINT) AS n
FROM (SELECT DISTINCT * FROM stage_events)
