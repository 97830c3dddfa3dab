-- Data-quality check missing_target_role.
SELECT 'missing_target_role' AS check_name, CAST(count(*) FILTER (WHERE (target_role IS NULL OR trim(target_role) = '')) AS BIGINT) AS n FROM candidates
