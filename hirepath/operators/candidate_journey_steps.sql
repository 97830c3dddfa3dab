-- Each candidate's ordered stays, one row per stay.
WITH d AS (
  SELECT event_id, candidate_id, stage_name, CASE WHEN regexp_full_match(entered_stage_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}') THEN try_strptime(entered_stage_at, '%Y-%m-%dT%H:%M:%S') END AS entered_at
  FROM (SELECT DISTINCT * FROM stage_events)
)
SELECT candidate_id,
       CAST(row_number() OVER (PARTITION BY candidate_id ORDER BY entered_at IS NULL, entered_at, event_id) AS BIGINT) AS position,
       event_id, stage_name, entered_at
FROM d
