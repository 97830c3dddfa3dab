-- Distinct candidates with a stale finished stay.
WITH e AS (SELECT DISTINCT * FROM stage_events),
kept AS (
  SELECT event_id, candidate_id, stage_name, entered_stage_at, exited_stage_at, owner,
         date_diff('second', CASE WHEN regexp_full_match(entered_stage_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}') THEN try_strptime(entered_stage_at, '%Y-%m-%dT%H:%M:%S') END, CASE WHEN regexp_full_match(exited_stage_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}') THEN try_strptime(exited_stage_at, '%Y-%m-%dT%H:%M:%S') END) AS secs
  FROM e
  WHERE (entered_stage_at IS NOT NULL AND entered_stage_at <> '') AND (exited_stage_at IS NOT NULL AND exited_stage_at <> '')
    AND stage_name NOT IN ('Hired', 'Rejected', 'Withdrawn', 'InvalidStage')
)
SELECT 'stale_candidates_gt_7d' AS metric, CAST(count(DISTINCT candidate_id) AS DOUBLE) AS value
FROM kept WHERE secs > 604800
