-- Candidates whose latest event by the end of each day has each active label.
WITH e AS (SELECT DISTINCT candidate_id, event_id, stage_name, CASE WHEN regexp_full_match(entered_stage_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}') THEN try_strptime(entered_stage_at, '%Y-%m-%dT%H:%M:%S') END AS entered FROM stage_events),
spans AS (
  SELECT stage_name, CAST(entered AS DATE) AS since, CAST(lead(entered) OVER (PARTITION BY candidate_id ORDER BY entered, event_id) AS DATE) AS until
  FROM e WHERE entered IS NOT NULL
),
days AS (SELECT CAST(unnest(generate_series(DATE '2023-09-04', DATE '2026-03-31', INTERVAL 1 DAY)) AS DATE) AS day),
grid AS (SELECT day, stage_name FROM days, (SELECT unnest(['Sourced','Contacted','Recruiter Screen','Hiring Manager','Panel','Offer']) AS stage_name))
SELECT g.day, g.stage_name, count(s.stage_name) AS n_candidates
FROM grid g LEFT JOIN spans s ON s.stage_name = g.stage_name AND s.since <= g.day AND (s.until IS NULL OR s.until > g.day)
GROUP BY g.day, g.stage_name
