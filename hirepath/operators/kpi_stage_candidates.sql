-- Distinct candidates reaching Offer, Hired, Rejected, Withdrawn and Panel.
SELECT metric, value FROM (SELECT 0 AS ord, 'offers' AS metric, (SELECT CAST((SELECT count(DISTINCT candidate_id) FROM stage_events WHERE stage_name = 'Offer') AS DOUBLE)) AS value
UNION ALL
SELECT 1 AS ord, 'hired' AS metric, (SELECT CAST((SELECT count(DISTINCT candidate_id) FROM stage_events WHERE stage_name = 'Hired') AS DOUBLE)) AS value
UNION ALL
SELECT 2 AS ord, 'rejected' AS metric, (SELECT CAST((SELECT count(DISTINCT candidate_id) FROM stage_events WHERE stage_name = 'Rejected') AS DOUBLE)) AS value
UNION ALL
SELECT 3 AS ord, 'withdrawn' AS metric, (SELECT CAST((SELECT count(DISTINCT candidate_id) FROM stage_events WHERE stage_name = 'Withdrawn') AS DOUBLE)) AS value
UNION ALL
SELECT 4 AS ord, 'panel_candidates' AS metric, (SELECT CAST((SELECT count(DISTINCT candidate_id) FROM stage_events WHERE stage_name = 'Panel') AS DOUBLE)) AS value) ORDER BY ord
