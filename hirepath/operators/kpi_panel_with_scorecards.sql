-- Panel candidates with a scorecard.
SELECT 'panel_with_scorecards' AS metric, CAST((SELECT count(DISTINCT candidate_id) FROM stage_events WHERE stage_name = 'Panel' AND candidate_id IN (SELECT candidate_id FROM scorecards)) AS DOUBLE) AS value
