-- The eleven headline KPIs in order.
SELECT metric, value FROM (SELECT 0 AS ord, 'open_roles' AS metric, (SELECT CAST(count(*) FILTER (WHERE status = 'Open') AS DOUBLE) FROM job_roles) AS value
UNION ALL
SELECT 1 AS ord, 'total_candidates' AS metric, (SELECT CAST(count(*) AS DOUBLE) FROM candidates) AS value
UNION ALL
SELECT 2 AS ord, 'offers' AS metric, (SELECT CAST((SELECT count(DISTINCT candidate_id) FROM stage_events WHERE stage_name = 'Offer') AS DOUBLE)) AS value
UNION ALL
SELECT 3 AS ord, 'hired' AS metric, (SELECT CAST((SELECT count(DISTINCT candidate_id) FROM stage_events WHERE stage_name = 'Hired') AS DOUBLE)) AS value
UNION ALL
SELECT 4 AS ord, 'rejected' AS metric, (SELECT CAST((SELECT count(DISTINCT candidate_id) FROM stage_events WHERE stage_name = 'Rejected') AS DOUBLE)) AS value
UNION ALL
SELECT 5 AS ord, 'withdrawn' AS metric, (SELECT CAST((SELECT count(DISTINCT candidate_id) FROM stage_events WHERE stage_name = 'Withdrawn') AS DOUBLE)) AS value
UNION ALL
SELECT 6 AS ord, 'offer_acceptance_rate' AS metric, (SELECT CASE WHEN (SELECT count(DISTINCT candidate_id) FROM stage_events WHERE stage_name = 'Offer') > 0 THEN CAST(CASE WHEN 2 * ((1000 * (SELECT count(DISTINCT candidate_id) FROM stage_events WHERE stage_name = 'Hired')) % (SELECT count(DISTINCT candidate_id) FROM stage_events WHERE stage_name = 'Offer')) > (SELECT count(DISTINCT candidate_id) FROM stage_events WHERE stage_name = 'Offer') THEN ((1000 * (SELECT count(DISTINCT candidate_id) FROM stage_events WHERE stage_name = 'Hired')) // (SELECT count(DISTINCT candidate_id) FROM stage_events WHERE stage_name = 'Offer')) + 1 WHEN 2 * ((1000 * (SELECT count(DISTINCT candidate_id) FROM stage_events WHERE stage_name = 'Hired')) % (SELECT count(DISTINCT candidate_id) FROM stage_events WHERE stage_name = 'Offer')) < (SELECT count(DISTINCT candidate_id) FROM stage_events WHERE stage_name = 'Offer') THEN ((1000 * (SELECT count(DISTINCT candidate_id) FROM stage_events WHERE stage_name = 'Hired')) // (SELECT count(DISTINCT candidate_id) FROM stage_events WHERE stage_name = 'Offer')) ELSE ((1000 * (SELECT count(DISTINCT candidate_id) FROM stage_events WHERE stage_name = 'Hired')) // (SELECT count(DISTINCT candidate_id) FROM stage_events WHERE stage_name = 'Offer')) + ((1000 * (SELECT count(DISTINCT candidate_id) FROM stage_events WHERE stage_name = 'Hired')) // (SELECT count(DISTINCT candidate_id) FROM stage_events WHERE stage_name = 'Offer')) % 2 END AS DOUBLE) / 1000 END) AS value
UNION ALL
SELECT 7 AS ord, 'stale_candidates_gt_7d' AS metric, (SELECT CAST(count(DISTINCT candidate_id) AS DOUBLE) FROM (
  SELECT candidate_id, date_diff('second', CASE WHEN regexp_full_match(entered_stage_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}') THEN try_strptime(entered_stage_at, '%Y-%m-%dT%H:%M:%S') END, CASE WHEN regexp_full_match(exited_stage_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}') THEN try_strptime(exited_stage_at, '%Y-%m-%dT%H:%M:%S') END) AS secs
  FROM (SELECT DISTINCT * FROM stage_events)
  WHERE (entered_stage_at IS NOT NULL AND entered_stage_at <> '') AND (exited_stage_at IS NOT NULL AND exited_stage_at <> '')
    AND stage_name NOT IN ('Hired', 'Rejected', 'Withdrawn', 'InvalidStage')
) WHERE secs > 604800) AS value
UNION ALL
SELECT 8 AS ord, 'invalid_stage_events' AS metric, (SELECT CAST(count(*) FILTER (WHERE stage_name = 'InvalidStage') AS DOUBLE) FROM (SELECT DISTINCT * FROM stage_events)) AS value
UNION ALL
SELECT 9 AS ord, 'panel_candidates' AS metric, (SELECT CAST((SELECT count(DISTINCT candidate_id) FROM stage_events WHERE stage_name = 'Panel') AS DOUBLE)) AS value
UNION ALL
SELECT 10 AS ord, 'scorecard_completion_rate' AS metric, (SELECT CASE WHEN (SELECT count(DISTINCT candidate_id) FROM stage_events WHERE stage_name = 'Panel') > 0 THEN CAST(CASE WHEN 2 * ((1000 * (SELECT count(DISTINCT candidate_id) FROM stage_events WHERE stage_name = 'Panel' AND candidate_id IN (SELECT candidate_id FROM scorecards))) % (SELECT count(DISTINCT candidate_id) FROM stage_events WHERE stage_name = 'Panel')) > (SELECT count(DISTINCT candidate_id) FROM stage_events WHERE stage_name = 'Panel') THEN ((1000 * (SELECT count(DISTINCT candidate_id) FROM stage_events WHERE stage_name = 'Panel' AND candidate_id IN (SELECT candidate_id FROM scorecards))) // (SELECT count(DISTINCT candidate_id) FROM stage_events WHERE stage_name = 'Panel')) + 1 WHEN 2 * ((1000 * (SELECT count(DISTINCT candidate_id) FROM stage_events WHERE stage_name = 'Panel' AND candidate_id IN (SELECT candidate_id FROM scorecards))) % (SELECT count(DISTINCT candidate_id) FROM stage_events WHERE stage_name = 'Panel')) < (SELECT count(DISTINCT candidate_id) FROM stage_events WHERE stage_name = 'Panel') THEN ((1000 * (SELECT count(DISTINCT candidate_id) FROM stage_events WHERE stage_name = 'Panel' AND candidate_id IN (SELECT candidate_id FROM scorecards))) // (SELECT count(DISTINCT candidate_id) FROM stage_events WHERE stage_name = 'Panel')) ELSE ((1000 * (SELECT count(DISTINCT candidate_id) FROM stage_events WHERE stage_name = 'Panel' AND candidate_id IN (SELECT candidate_id FROM scorecards))) // (SELECT count(DISTINCT candidate_id) FROM stage_events WHERE stage_name = 'Panel')) + ((1000 * (SELECT count(DISTINCT candidate_id) FROM stage_events WHERE stage_name = 'Panel' AND candidate_id IN (SELECT candidate_id FROM scorecards))) // (SELECT count(DISTINCT candidate_id) FROM stage_events WHERE stage_name = 'Panel')) % 2 END AS DOUBLE) / 1000 END) AS value) ORDER BY ord
