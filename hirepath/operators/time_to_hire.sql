-- Days from first dated Sourced entry to first dated Hired entry.
WITH f AS (
  SELECT candidate_id,
         min(CASE WHEN stage_name = 'Sourced' THEN CASE WHEN regexp_full_match(entered_stage_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}') THEN try_strptime(entered_stage_at, '%Y-%m-%dT%H:%M:%S') END END) AS sourced_at,
         min(CASE WHEN stage_name = 'Hired' THEN CASE WHEN regexp_full_match(entered_stage_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}') THEN try_strptime(entered_stage_at, '%Y-%m-%dT%H:%M:%S') END END) AS hired_at
  FROM stage_events GROUP BY candidate_id
)
SELECT candidate_id, sourced_at, hired_at, date_diff('second', sourced_at, hired_at) / 86400::DOUBLE AS days_to_hire
FROM f WHERE sourced_at IS NOT NULL AND hired_at IS NOT NULL
