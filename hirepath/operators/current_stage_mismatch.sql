-- Candidates whose current stage differs from their latest stay's label.
WITH l AS (
  SELECT candidate_id, stage_name AS latest_stage FROM (
    SELECT candidate_id, stage_name, row_number() OVER (
      PARTITION BY candidate_id
      ORDER BY (CASE WHEN regexp_full_match(entered_stage_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}') THEN try_strptime(entered_stage_at, '%Y-%m-%dT%H:%M:%S') END) IS NULL DESC, CASE WHEN regexp_full_match(entered_stage_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}') THEN try_strptime(entered_stage_at, '%Y-%m-%dT%H:%M:%S') END DESC, event_id DESC) AS rn
    FROM stage_events
  ) WHERE rn = 1
)
SELECT c.candidate_id, c.current_stage, l.latest_stage
FROM candidates c JOIN l ON l.candidate_id = c.candidate_id
WHERE c.current_stage IS DISTINCT FROM l.latest_stage
