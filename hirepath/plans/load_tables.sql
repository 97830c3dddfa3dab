-- A strict load: per-table counts, or no rows when any constraint is broken.
WITH v AS (SELECT sum(n) AS total FROM (
SELECT 0 AS ord, 'job_roles' AS table_name, 'pk_role_id' AS constraint_name, (SELECT CAST(coalesce(sum(c), 0) AS BIGINT) FROM (SELECT role_id, count(*) AS c FROM job_roles GROUP BY role_id) WHERE role_id IS NULL OR c > 1) AS n
UNION ALL
SELECT 1 AS ord, 'candidates' AS table_name, 'pk_candidate_id' AS constraint_name, (SELECT CAST(coalesce(sum(c), 0) AS BIGINT) FROM (SELECT candidate_id, count(*) AS c FROM candidates GROUP BY candidate_id) WHERE candidate_id IS NULL OR c > 1) AS n
UNION ALL
SELECT 2 AS ord, 'stage_events' AS table_name, 'pk_event_id' AS constraint_name, (SELECT CAST(coalesce(sum(c), 0) AS BIGINT) FROM (SELECT event_id, count(*) AS c FROM stage_events GROUP BY event_id) WHERE event_id IS NULL OR c > 1) AS n
UNION ALL
SELECT 3 AS ord, 'scorecards' AS table_name, 'pk_scorecard_id' AS constraint_name, (SELECT CAST(coalesce(sum(c), 0) AS BIGINT) FROM (SELECT scorecard_id, count(*) AS c FROM scorecards GROUP BY scorecard_id) WHERE scorecard_id IS NULL OR c > 1) AS n
UNION ALL
SELECT 4 AS ord, 'job_roles' AS table_name, 'nn_role_name' AS constraint_name, (SELECT CAST(count(*) AS BIGINT) FROM job_roles WHERE role_name IS NULL) AS n
UNION ALL
SELECT 5 AS ord, 'candidates' AS table_name, 'nn_full_name' AS constraint_name, (SELECT CAST(count(*) AS BIGINT) FROM candidates WHERE full_name IS NULL) AS n
UNION ALL
SELECT 6 AS ord, 'stage_events' AS table_name, 'nn_candidate_id' AS constraint_name, (SELECT CAST(count(*) AS BIGINT) FROM stage_events WHERE candidate_id IS NULL) AS n
UNION ALL
SELECT 7 AS ord, 'stage_events' AS table_name, 'nn_stage_name' AS constraint_name, (SELECT CAST(count(*) AS BIGINT) FROM stage_events WHERE stage_name IS NULL) AS n
UNION ALL
SELECT 8 AS ord, 'scorecards' AS table_name, 'nn_candidate_id' AS constraint_name, (SELECT CAST(count(*) AS BIGINT) FROM scorecards WHERE candidate_id IS NULL) AS n
UNION ALL
SELECT 9 AS ord, 'stage_events' AS table_name, 'fk_candidate_id' AS constraint_name, (SELECT CAST(count(*) AS BIGINT) FROM stage_events x WHERE x.candidate_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM candidates c WHERE c.candidate_id = x.candidate_id)) AS n
UNION ALL
SELECT 10 AS ord, 'scorecards' AS table_name, 'fk_candidate_id' AS constraint_name, (SELECT CAST(count(*) AS BIGINT) FROM scorecards x WHERE x.candidate_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM candidates c WHERE c.candidate_id = x.candidate_id)) AS n
)),
c AS (
SELECT 0 AS ord, 'job_roles' AS table_name, CAST(count(*) AS BIGINT) AS n FROM job_roles
UNION ALL
SELECT 1 AS ord, 'candidates' AS table_name, CAST(count(*) AS BIGINT) AS n FROM candidates
UNION ALL
SELECT 2 AS ord, 'stage_events' AS table_name, CAST(count(*) AS BIGINT) AS n FROM stage_events
UNION ALL
SELECT 3 AS ord, 'scorecards' AS table_name, CAST(count(*) AS BIGINT) AS n FROM scorecards
UNION ALL
SELECT 4 AS ord, 'talent_market_map' AS table_name, CAST(count(*) AS BIGINT) AS n FROM talent_market_map
)
SELECT table_name, n AS rows_read, n AS rows_written FROM c WHERE (SELECT total FROM v) = 0 ORDER BY ord
