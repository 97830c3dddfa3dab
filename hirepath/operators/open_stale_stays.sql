-- Active stays open on 2026-03-31 that have lasted more than seven days.
WITH e AS (SELECT DISTINCT * FROM stage_events),
o AS (
  SELECT event_id, candidate_id, stage_name, entered_stage_at,
         date_diff('second', CASE WHEN regexp_full_match(entered_stage_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}') THEN try_strptime(entered_stage_at, '%Y-%m-%dT%H:%M:%S') END, TIMESTAMP '2026-03-31 00:00:00') AS secs
  FROM e
  WHERE stage_name IN ('Sourced','Contacted','Recruiter Screen','Hiring Manager','Panel','Offer') AND (exited_stage_at IS NULL OR exited_stage_at = '')
)
SELECT event_id, candidate_id, stage_name, entered_stage_at, secs / 86400::DOUBLE AS open_days
FROM o WHERE secs IS NOT NULL AND secs >= 0 AND secs > 604800
