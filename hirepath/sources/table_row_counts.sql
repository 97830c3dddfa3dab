-- Rows of each input table as given.
SELECT table_name, n FROM (
SELECT 0 AS ord, 'job_roles' AS table_name, CAST(count(*) AS BIGINT) AS n FROM job_roles
UNION ALL
SELECT 1 AS ord, 'candidates' AS table_name, CAST(count(*) AS BIGINT) AS n FROM candidates
UNION ALL
SELECT 2 AS ord, 'stage_events' AS table_name, CAST(count(*) AS BIGINT) AS n FROM stage_events
UNION ALL
SELECT 3 AS ord, 'scorecards' AS table_name, CAST(count(*) AS BIGINT) AS n FROM scorecards
UNION ALL
SELECT 4 AS ord, 'talent_market_map' AS table_name, CAST(count(*) AS BIGINT) AS n FROM talent_market_map
) ORDER BY ord
