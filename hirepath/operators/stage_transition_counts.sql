-- Moves between consecutive dated stays of each candidate.
WITH d AS (
  SELECT event_id, candidate_id, stage_name, CASE WHEN regexp_full_match(entered_stage_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}') THEN try_strptime(entered_stage_at, '%Y-%m-%dT%H:%M:%S') END AS entered
  FROM (SELECT DISTINCT * FROM stage_events)
),
p AS (
  SELECT candidate_id, stage_name AS from_stage,
         lead(stage_name) OVER (PARTITION BY candidate_id ORDER BY entered, event_id) AS to_stage,
         lead(event_id) OVER (PARTITION BY candidate_id ORDER BY entered, event_id) AS next_event
  FROM d WHERE entered IS NOT NULL
)
SELECT from_stage, to_stage, CAST(count(*) AS BIGINT) AS n_transitions, CAST(count(DISTINCT candidate_id) AS BIGINT) AS n_candidates
FROM p WHERE next_event IS NOT NULL GROUP BY from_stage, to_stage
