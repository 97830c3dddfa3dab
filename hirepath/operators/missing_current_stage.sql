-- Data-quality check missing_current_stage.
SELECT 'missing_current_stage' AS check_name, CAST(count(*) FILTER (WHERE (current_stage IS NULL OR trim(current_stage) = '')) AS BIGINT) AS n FROM candidates
