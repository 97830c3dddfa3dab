-- Share of stays still in their stage after each number of days, open stays included.
WITH e AS (SELECT DISTINCT event_id, stage_name, CASE WHEN regexp_full_match(entered_stage_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}') THEN try_strptime(entered_stage_at, '%Y-%m-%dT%H:%M:%S') END AS entered, exited_stage_at, CASE WHEN regexp_full_match(exited_stage_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}') THEN try_strptime(exited_stage_at, '%Y-%m-%dT%H:%M:%S') END AS exited FROM stage_events),
l AS (
  SELECT stage_name, coalesce(exited_stage_at, '') <> '' AND exited <= TIMESTAMP '2026-03-31' AS ended,
         date_diff('second', entered, CASE WHEN coalesce(exited_stage_at, '') = '' THEN TIMESTAMP '2026-03-31' ELSE least(exited, TIMESTAMP '2026-03-31') END) AS seconds
  FROM e WHERE stage_name IN ('Sourced','Contacted','Recruiter Screen','Hiring Manager','Panel','Offer') AND entered <= TIMESTAMP '2026-03-31' AND (coalesce(exited_stage_at, '') = '' OR exited IS NOT NULL)
),
d AS (SELECT stage_name, ended, seconds // 86400 AS days FROM l WHERE seconds >= 0),
r AS (
  SELECT k.stage_name, k.days, count(*) AS n_at_risk, count(*) FILTER (WHERE d.ended AND d.days = k.days) AS n_ended
  FROM (SELECT DISTINCT stage_name, days FROM d WHERE ended) k JOIN d ON d.stage_name = k.stage_name AND d.days >= k.days
  GROUP BY k.stage_name, k.days
)
SELECT stage_name, days, n_at_risk, n_ended, product(1 - n_ended / n_at_risk) OVER (PARTITION BY stage_name ORDER BY days) AS share_staying FROM r
