-- Data-quality check panel_without_scorecard.
SELECT 'panel_without_scorecard' AS check_name, CAST(count(*) AS BIGINT) AS n
FROM (SELECT DISTINCT candidate_id FROM stage_events WHERE stage_name = 'Panel') p
WHERE NOT EXISTS (SELECT 1 FROM scorecards s WHERE s.candidate_id = p.candidate_id)
