-- Each candidate's ordered stage history.
WITH d AS (
  SELECT event_id, candidate_id, stage_name, CASE WHEN regexp_full_match(entered_stage_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}') THEN try_strptime(entered_stage_at, '%Y-%m-%dT%H:%M:%S') END AS entered
  FROM (SELECT DISTINCT * FROM stage_events)
)
SELECT candidate_id,
       list(stage_name ORDER BY entered IS NULL, entered, event_id) AS stages,
       CAST(count(*) AS BIGINT) AS n_events,
       min(entered) AS first_entered_at,
       max(entered) AS last_entered_at
FROM d GROUP BY candidate_id
