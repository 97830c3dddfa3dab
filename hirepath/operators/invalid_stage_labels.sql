-- Data-quality check invalid_stage_labels.
SELECT 'invalid_stage_labels' AS check_name, CAST(count(*) FILTER (WHERE stage_name NOT IN ('Sourced','Contacted','Recruiter Screen','Hiring Manager','Panel','Offer','Hired','Rejected','Withdrawn')) AS BIGINT) AS n FROM (SELECT DISTINCT * FROM stage_events)
