-- Waits of more than seven days of candidates in progress, once the whole event stream has been read.
WITH moments AS (SELECT DISTINCT candidate_id, recorded_at FROM stage_events WHERE recorded_at IS NOT NULL),
waits AS (
  SELECT candidate_id, recorded_at AS waiting_since,
         coalesce(lead(recorded_at) OVER (PARTITION BY candidate_id ORDER BY recorded_at), (SELECT max(recorded_at) FROM moments)) AS ended
  FROM moments
),
stays AS (
  SELECT candidate_id, recorded_at, event_id, stage_name,
         CASE WHEN regexp_full_match(entered_stage_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}') THEN try_strptime(entered_stage_at, '%Y-%m-%dT%H:%M:%S') END AS entered
  FROM stage_events
),
placed AS (
  SELECT w.candidate_id, w.waiting_since, s.stage_name,
         row_number() OVER (PARTITION BY w.candidate_id, w.waiting_since ORDER BY s.entered IS NULL DESC, s.entered DESC, s.event_id DESC) AS place
  FROM waits w JOIN stays s ON s.candidate_id = w.candidate_id AND s.recorded_at <= w.waiting_since
  WHERE w.ended - w.waiting_since > INTERVAL 7 DAY
)
SELECT candidate_id, waiting_since, stage_name FROM placed
WHERE place = 1 AND stage_name IN ('Sourced', 'Contacted', 'Recruiter Screen', 'Hiring Manager', 'Panel', 'Offer')
