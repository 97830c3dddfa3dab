-- Share of Panel candidates with a scorecard.
SELECT metric, value FROM (SELECT 0 AS ord, 'scorecard_completion_rate' AS metric, (SELECT CASE WHEN (SELECT count(DISTINCT candidate_id) FROM stage_events WHERE stage_name = 'Panel') > 0 THEN CAST(CASE WHEN 2 * ((1000 * (SELECT count(DISTINCT candidate_id) FROM stage_events WHERE stage_name = 'Panel' AND candidate_id IN (SELECT candidate_id FROM scorecards))) % (SELECT count(DISTINCT candidate_id) FROM stage_events WHERE stage_name = 'Panel')) > (SELECT count(DISTINCT candidate_id) FROM stage_events WHERE stage_name = 'Panel') THEN ((1000 * (SELECT count(DISTINCT candidate_id) FROM stage_events WHERE stage_name = 'Panel' AND candidate_id IN (SELECT candidate_id FROM scorecards))) // (SELECT count(DISTINCT candidate_id) FROM stage_events WHERE stage_name = 'Panel')) + 1 WHEN 2 * ((1000 * (SELECT count(DISTINCT candidate_id) FROM stage_events WHERE stage_name = 'Panel' AND candidate_id IN (SELECT candidate_id FROM scorecards))) % (SELECT count(DISTINCT candidate_id) FROM stage_events WHERE stage_name = 'Panel')) < (SELECT count(DISTINCT candidate_id) FROM stage_events WHERE stage_name = 'Panel') THEN ((1000 * (SELECT count(DISTINCT candidate_id) FROM stage_events WHERE stage_name = 'Panel' AND candidate_id IN (SELECT candidate_id FROM scorecards))) // (SELECT count(DISTINCT candidate_id) FROM stage_events WHERE stage_name = 'Panel')) ELSE ((1000 * (SELECT count(DISTINCT candidate_id) FROM stage_events WHERE stage_name = 'Panel' AND candidate_id IN (SELECT candidate_id FROM scorecards))) // (SELECT count(DISTINCT candidate_id) FROM stage_events WHERE stage_name = 'Panel')) + ((1000 * (SELECT count(DISTINCT candidate_id) FROM stage_events WHERE stage_name = 'Panel' AND candidate_id IN (SELECT candidate_id FROM scorecards))) // (SELECT count(DISTINCT candidate_id) FROM stage_events WHERE stage_name = 'Panel')) % 2 END AS DOUBLE) / 1000 END) AS value)
